-- uses: session_numbers
SELECT sgsnplmnidentifier AS visited_network,
       CASE WHEN strftime(try_cast(timeoffirstusage AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timeoffirstusage
            THEN try_cast(timeoffirstusage AS TIMESTAMP)::DATE END AS usage_day,
       count(DISTINCT nullif(servedimsi, '')) AS subscribers, count(*) AS records,
       sum(coalesce(numbers[1], 0) + coalesce(numbers[2], 0))::BIGINT AS volume
FROM session_numbers
WHERE timeoffirstusage <> 'timeOfFirstUsage' AND sgsnplmnidentifier NOT IN ('', '00101')
GROUP BY ALL
