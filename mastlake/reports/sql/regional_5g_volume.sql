-- uses: kpi_daily_subscriber
SELECT region, volume::BIGINT AS vol_5g, volume / nullif(sum(volume) OVER (), 0) AS share
FROM (SELECT region, sum(vol_5g) AS volume FROM kpi_daily_subscriber GROUP BY region)
