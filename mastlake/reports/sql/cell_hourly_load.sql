-- uses: slot_intervals
WITH hours AS (
    SELECT *, (uplink + downlink)::HUGEINT AS total,
           unnest(generate_series(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM slot_intervals
    WHERE cell_id IS NOT NULL AND seconds BETWEEN 0 AND 86400
),
loads AS (
    SELECT cell_id, hour_start,
           sum(CASE WHEN seconds = 0 THEN total
                    ELSE total * date_diff('second', start_ts, least(end_ts, hour_start + INTERVAL 1 HOUR))
                             // seconds
                         - total * date_diff('second', start_ts, greatest(start_ts, hour_start)) // seconds
               END)::BIGINT AS volume,
           count(*) AS intervals
    FROM hours
    WHERE seconds = 0 OR hour_start < end_ts
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY cell_id, hour_start::DATE ORDER BY volume DESC, hour_start) = 1
          AS is_busy_hour
FROM loads
