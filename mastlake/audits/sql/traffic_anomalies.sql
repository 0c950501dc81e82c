-- uses: usage_records, current_cells
WITH counts AS (
    SELECT wilaya, usage_day, count(*) AS seen
    FROM usage_records JOIN current_cells USING (cell_id)
    WHERE wilaya IS NOT NULL AND usage_day IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT wilaya, unnest((SELECT list(DISTINCT usage_day) FROM counts)) AS usage_day
    FROM (SELECT DISTINCT wilaya FROM counts)
)
SELECT wilaya, usage_day, coalesce(seen, 0) AS records,
       median(records) OVER (PARTITION BY wilaya) AS typical, (records + 1) / (typical + 1) AS ratio
FROM grid LEFT JOIN counts USING (wilaya, usage_day)
QUALIFY ratio > 3 OR ratio < 1 / 3
