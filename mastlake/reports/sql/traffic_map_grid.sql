-- uses: kpi_daily_subscriber
SELECT squares_per_degree, floor(longitude::DOUBLE * squares_per_degree)::INT AS grid_x,
       floor(latitude::DOUBLE * squares_per_degree)::INT AS grid_y, count(*) AS subscribers,
       count(*) FILTER (vol_5g > 0) AS subscribers_5g,
       sum(vol_4g)::BIGINT AS vol_4g, sum(vol_5g)::BIGINT AS vol_5g
FROM (SELECT *, unnest([1, 8, 64]) AS squares_per_degree FROM kpi_daily_subscriber)
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
GROUP BY ALL
