-- uses: kpi_daily_subscriber
SELECT wilaya, row_number() OVER (PARTITION BY wilaya ORDER BY volume DESC, servedimsi)::INT AS position,
       servedimsi, volume, vol_5g, volume / nullif(sum(volume) OVER (PARTITION BY wilaya), 0) AS share
FROM (SELECT *, vol_4g + vol_5g AS volume FROM kpi_daily_subscriber)
WHERE wilaya IS NOT NULL AND servedimsi IS NOT NULL
QUALIFY position <= 10
