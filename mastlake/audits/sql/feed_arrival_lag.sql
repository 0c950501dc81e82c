-- uses: measured_usage
SELECT feed, usage_day, len(lags) AS records, late_records, lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(95 * len(lags) + 99) // 100] AS p95_lag, lags[-1] AS max_lag
FROM (
    SELECT feed, usage_ts::DATE AS usage_day,
           count(*) FILTER (inserted::DATE > usage_ts::DATE) AS late_records,
           list_sort(list(date_diff('second', usage_ts, inserted))) AS lags
    FROM (SELECT *, try_cast(insertion_dt AS TIMESTAMP) AS inserted FROM measured_usage)
    WHERE is_valid AND usage_ts IS NOT NULL AND strftime(inserted, '%Y-%m-%d %H:%M:%S') = insertion_dt
    GROUP BY feed, usage_day
)
