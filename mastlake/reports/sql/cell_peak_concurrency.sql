-- uses: slot_intervals
WITH pieces AS (
    -- What each interval adds to the time that its subscriber's earlier ones already cover.
    SELECT cell_id, end_ts,
           greatest(start_ts, max(end_ts) OVER (
               PARTITION BY cell_id, servedimsi ORDER BY start_ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS from_ts
    FROM slot_intervals
    WHERE cell_id IS NOT NULL AND servedimsi IS NOT NULL AND seconds BETWEEN 1 AND 86400
    QUALIFY from_ts < end_ts
),
steps AS (
    SELECT cell_id, moment, sum(sum(change)) OVER in_order AS active, lead(moment) OVER in_order AS until
    FROM (SELECT cell_id, unnest([from_ts, end_ts]) AS moment, unnest([1, -1]) AS change FROM pieces)
    GROUP BY cell_id, moment
    WINDOW in_order AS (PARTITION BY cell_id ORDER BY moment)
)
SELECT cell_id, max(active)::BIGINT AS peak, first(moment ORDER BY active DESC, moment) AS peak_ts,
       sum(date_diff('second', moment, until))::BIGINT AS busy_seconds
FROM steps
WHERE active > 0
GROUP BY cell_id
