-- uses: kpi_daily_subscriber
SELECT CASE WHEN grouping(region) = 1 THEN 'total' WHEN grouping(wilaya) = 1 THEN 'region'
            WHEN grouping(commune) = 1 THEN 'wilaya' ELSE 'commune' END AS geo_level,
       region, wilaya, commune, count(servedimsi) AS subscribers,
       count(servedimsi) FILTER (k.vol_5g > 0) AS subscribers_5g,
       sum(k.vol_4g)::BIGINT AS vol_4g, sum(k.vol_5g)::BIGINT AS vol_5g,
       sum(k.vol_5g) / nullif(sum(k.vol_4g + k.vol_5g), 0) AS share_5g
FROM kpi_daily_subscriber AS k
GROUP BY ROLLUP (region, wilaya, commune)
HAVING count(*) > 0
