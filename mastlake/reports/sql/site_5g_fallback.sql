-- uses: usage_records, current_cells
SELECT site_id, count(DISTINCT servedimsi) AS subscribers_5g,
       coalesce(sum(volume) FILTER (feed = 'session'), 0)::BIGINT AS volume_5g,
       coalesce(sum(volume) FILTER (feed = 'slot'), 0)::BIGINT AS fallback_volume,
       fallback_volume / nullif(sum(volume), 0) AS fallback_share
FROM usage_records
SEMI JOIN (SELECT * FROM usage_records WHERE feed = 'session') USING (servedimsi, usage_day)
JOIN current_cells USING (cell_id)
JOIN (
    SELECT site_id, min(try_cast(start_date AS DATE)) AS launch_day
    FROM current_cells
    WHERE technologie = '5G' AND try_cast(start_date AS DATE)::VARCHAR = start_date
    GROUP BY site_id
) USING (site_id)
WHERE usage_day >= launch_day
GROUP BY site_id
