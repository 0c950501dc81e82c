-- The usage records that have a SIM and a day, with the SIM's first day on 5G.
-- uses: usage_records
SELECT *, min(usage_day) FILTER (feed = 'session') OVER (PARTITION BY servedimsi) AS first_5g_day
FROM usage_records
WHERE servedimsi IS NOT NULL AND usage_day IS NOT NULL
