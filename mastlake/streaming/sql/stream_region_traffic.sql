-- uses: usage_records, current_cells
SELECT time_bucket(INTERVAL 15 MINUTES, usage_ts) - to_minutes(minutes_back) AS window_start, region,
       count(*) AS records, sum(uplink)::BIGINT AS uplink, sum(downlink)::BIGINT AS downlink
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM usage_records)
LEFT JOIN current_cells USING (cell_id)
WHERE feed = 'session' AND usage_ts IS NOT NULL
GROUP BY ALL
