-- uses: session_numbers
SELECT servedimsi, chargingid, count(*) AS records,
       coalesce(sum(numbers[1]), 0)::BIGINT AS uplink, coalesce(sum(numbers[2]), 0)::BIGINT AS downlink,
       count(DISTINCT nullif(cell_id, '')) AS cells,
       min(first_ts) FILTER (strftime(first_ts, '%Y-%m-%d %H:%M:%S') = timeoffirstusage) AS started,
       max(last_ts) FILTER (strftime(last_ts, '%Y-%m-%d %H:%M:%S') = changetime) AS ended,
       CASE WHEN bool_or(causeforrecclosing = '4') THEN 'dropped'
            WHEN bool_or(causeforrecclosing = '0') THEN 'closed' ELSE 'open' END AS outcome
FROM (
    SELECT DISTINCT * EXCLUDE (file_id, file_arriving_date, insertion_dt),
           try_cast(timeoffirstusage AS TIMESTAMP) AS first_ts, try_cast(changetime AS TIMESTAMP) AS last_ts
    FROM session_numbers
)
WHERE timeoffirstusage <> 'timeOfFirstUsage' AND servedimsi <> '' AND chargingid <> ''
GROUP BY servedimsi, chargingid
