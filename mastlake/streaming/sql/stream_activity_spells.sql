-- uses: usage_records
WITH marked AS (
    SELECT *, coalesce(usage_ts - lag(usage_ts) OVER (PARTITION BY servedimsi ORDER BY usage_ts)
                       >= INTERVAL 1800 SECONDS, true) AS opens
    FROM usage_records
    WHERE feed = 'session' AND servedimsi IS NOT NULL AND usage_ts IS NOT NULL
)
SELECT servedimsi, min(usage_ts) AS spell_start, max(usage_ts) AS spell_end,
       count(*) AS records, sum(volume)::BIGINT AS volume
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY servedimsi ORDER BY usage_ts) AS spell FROM marked)
GROUP BY servedimsi, spell
