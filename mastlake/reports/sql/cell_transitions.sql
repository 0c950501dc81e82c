-- uses: usage_records
SELECT from_cell, to_cell, count(*) AS moves, count(DISTINCT servedimsi) AS subscribers
FROM (
    SELECT servedimsi, lag(cell_id) OVER in_order AS from_cell, cell_id AS to_cell,
           date_diff('second', lag(usage_ts) OVER in_order, usage_ts) AS elapsed
    FROM (SELECT DISTINCT servedimsi, usage_ts, cell_id FROM usage_records)
    WHERE servedimsi IS NOT NULL AND usage_ts IS NOT NULL AND cell_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY servedimsi ORDER BY usage_ts, cell_id)
)
WHERE from_cell <> to_cell AND elapsed <= 3600
GROUP BY ALL
