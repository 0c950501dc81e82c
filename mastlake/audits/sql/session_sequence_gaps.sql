SELECT servedimsi, chargingid,
       lag(number, 1, 0) OVER (PARTITION BY servedimsi, chargingid ORDER BY number) + 1 AS gap_from,
       number - 1 AS gap_to, number - gap_from AS missing
FROM (
    SELECT DISTINCT servedimsi, chargingid, try_cast(recordsequencenumber AS BIGINT) AS number
    FROM session_usage
    WHERE servedimsi <> '' AND chargingid <> '' AND regexp_full_match(recordsequencenumber, '[0-9]{1,9}')
)
WHERE number > 0
QUALIFY missing > 0
