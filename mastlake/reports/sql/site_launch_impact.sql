-- uses: current_cells, usage_records
WITH launches AS (
    SELECT site_id, min(try_cast(start_date AS DATE)) AS launch_day
    FROM current_cells
    WHERE technologie = '5G' AND strftime(try_cast(start_date AS DATE), '%Y-%m-%d') = start_date
    GROUP BY site_id
)
SELECT site_id, launch_day,
       coalesce(sum(volume) FILTER (launch_day - usage_day BETWEEN 1 AND 7), 0)::BIGINT AS volume_before,
       coalesce(sum(volume) FILTER (usage_day - launch_day BETWEEN 1 AND 7), 0)::BIGINT AS volume_after,
       count(DISTINCT servedimsi) FILTER (launch_day - usage_day BETWEEN 1 AND 7) AS subscribers_before,
       count(DISTINCT servedimsi) FILTER (usage_day - launch_day BETWEEN 1 AND 7) AS subscribers_after
FROM launches
JOIN current_cells USING (site_id)
LEFT JOIN usage_records USING (cell_id)
WHERE launch_day - 7 >= (SELECT min(usage_day) FROM usage_records)
  AND launch_day + 7 <= (SELECT max(usage_day) FROM usage_records)
GROUP BY site_id, launch_day
