-- uses: usage_records
SELECT servedimsi, earliest AS first_ts, min(cell_id) FILTER (usage_ts = earliest) AS first_cell,
       max(usage_ts) AS last_ts, count(*) AS records
FROM (
    SELECT *, min(usage_ts) OVER (PARTITION BY servedimsi) AS earliest
    FROM usage_records
    WHERE feed = 'session' AND servedimsi IS NOT NULL
)
GROUP BY servedimsi, earliest
