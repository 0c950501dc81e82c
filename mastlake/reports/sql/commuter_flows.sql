-- uses: usage_records, current_cells
WITH usual AS (
    SELECT servedimsi, wilaya, commune,
           CASE WHEN hour(usage_ts) >= 22 OR hour(usage_ts) < 6 THEN 'home'
                WHEN hour(usage_ts) >= 8 AND hour(usage_ts) < 18 THEN 'work' END AS place
    FROM usage_records
    JOIN current_cells USING (cell_id)
    WHERE wilaya IS NOT NULL AND commune IS NOT NULL
    GROUP BY servedimsi, wilaya, commune, place
    QUALIFY row_number() OVER (PARTITION BY servedimsi, place ORDER BY count(*) DESC, wilaya, commune) = 1
)
SELECT h.wilaya AS home_wilaya, h.commune AS home_commune, w.wilaya AS work_wilaya, w.commune AS work_commune,
       count(*) AS subscribers,
       count(*) FILTER (servedimsi IN (SELECT servedimsi FROM usage_records WHERE feed = 'session'))
           AS subscribers_5g
FROM usual AS h
JOIN usual AS w USING (servedimsi)
WHERE h.place = 'home' AND w.place = 'work'
GROUP BY ALL
