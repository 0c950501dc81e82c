-- uses: subscriber_records, current_cells
WITH seen AS (
    SELECT DISTINCT region, usage_day, servedimsi, feed
    FROM subscriber_records LEFT JOIN current_cells USING (cell_id)
),
grid AS (
    SELECT region, unnest((SELECT list(DISTINCT usage_day) FROM seen)) AS usage_day
    FROM (SELECT DISTINCT region FROM seen)
)
SELECT g.region, g.usage_day,
       count(DISTINCT servedimsi) FILTER (s.usage_day = g.usage_day) AS active_1d,
       count(DISTINCT servedimsi) AS active_7d,
       count(DISTINCT servedimsi) FILTER (feed = 'session') AS active_5g_7d
FROM grid AS g
LEFT JOIN seen AS s
    ON s.region IS NOT DISTINCT FROM g.region AND s.usage_day BETWEEN g.usage_day - 6 AND g.usage_day
GROUP BY g.region, g.usage_day
