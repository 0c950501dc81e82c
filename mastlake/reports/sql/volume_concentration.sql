-- uses: kpi_daily_subscriber
SELECT band, count(*) AS subscribers, sum(total)::BIGINT AS volume, sum(vol_5g)::BIGINT AS vol_5g,
       min(total) AS min_volume,
       sum(sum(total)) OVER (ORDER BY band) / nullif(sum(sum(total)) OVER (), 0) AS cumulative_share
FROM (
    SELECT vol_5g, vol_4g + vol_5g AS total,
           (1 + 100 * (row_number() OVER (ORDER BY total DESC, servedimsi) - 1) // count(*) OVER ())::INT
               AS band
    FROM kpi_daily_subscriber
    WHERE servedimsi IS NOT NULL
)
GROUP BY band
