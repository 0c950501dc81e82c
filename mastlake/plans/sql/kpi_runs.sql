-- The KPI of each run that the definitions speak of: over all records or those delivered early or
-- later, and for one run date or by day of use.
-- uses: measured_usage, offer_lookup, cell_lookup
WITH run_usage AS (
    SELECT run, CASE WHEN run LIKE '%by day' THEN usage_ts::DATE::VARCHAR ELSE '2026-06-01' END AS date,
           feed, servedimsi, offering_id, cell_id, volume,
           servedimsi IS NOT NULL
               AND bool_or(feed = 'session') OVER (PARTITION BY run, date, servedimsi) AS on_5g
    FROM (
        SELECT *, unnest(CASE WHEN file_arriving_date < '2026-05-25'
                              THEN ['all', 'all by day', 'early', 'early by day']
                              ELSE ['all', 'all by day', 'later'] END) AS run
        FROM measured_usage
        WHERE is_valid
    )
    WHERE date IS NOT NULL
),
enriched AS (
    SELECT *, CASE WHEN feed = 'slot' AND on_5g THEN '5G' ELSE line_type END AS shown_type
    FROM run_usage
    JOIN offer_lookup USING (offering_id)
    LEFT JOIN cell_lookup USING (cell_id)
    WHERE feed = 'session' OR line_type IN ('3G', '4G', '5G')
),
locations AS (
    SELECT run, date, feed, servedimsi, region, wilaya, commune, longitude, latitude
    FROM enriched
    WHERE region IS NOT NULL
    GROUP BY run, date, feed, servedimsi, region, wilaya, commune, longitude, latitude
    QUALIFY row_number() OVER (
        PARTITION BY run, date, feed, servedimsi
        ORDER BY count(*) DESC, region, wilaya NULLS FIRST, commune NULLS FIRST,
                 longitude NULLS FIRST, latitude NULLS FIRST
    ) = 1
),
feeds AS (
    SELECT *
    FROM (
        SELECT run, date, feed, servedimsi,
               sum(CASE WHEN feed = 'slot' AND shown_type <> '5G' THEN volume ELSE 0 END) AS on_4g,
               sum(volume) - on_4g AS on_5g,
               first([shown_type, main_tp, tariff_profile]
                     ORDER BY line_type NULLS FIRST, main_tp NULLS FIRST,
                              tariff_profile NULLS FIRST) AS tariff
        FROM enriched
        GROUP BY run, date, feed, servedimsi
    )
    LEFT JOIN locations USING (run, date, feed, servedimsi)
)
SELECT *
FROM (
    SELECT run, date, servedimsi, coalesce(s.tariff[1], t.tariff[1]) AS line_type,
           coalesce(t.on_4g, 0)::BIGINT AS vol_4g,
           (coalesce(s.on_5g, 0) + coalesce(t.on_5g, 0))::BIGINT AS vol_5g,
           concat_ws('_', date, servedimsi) AS record_key,
           coalesce(s.tariff[2], t.tariff[2], 'UNKNOWN') AS main_tp,
           coalesce(s.tariff[3], t.tariff[3], 'UNKNOWN') AS tariff_profile,
           coalesce(s.region, t.region) AS region, coalesce(s.wilaya, t.wilaya) AS wilaya,
           coalesce(s.commune, t.commune) AS commune,
           coalesce(s.longitude, t.longitude) AS longitude, coalesce(s.latitude, t.latitude) AS latitude
    FROM (SELECT * FROM feeds WHERE feed = 'session') AS s
    FULL JOIN (SELECT * FROM feeds WHERE feed = 'slot') AS t USING (run, date, servedimsi)
)
QUALIFY row_number() OVER (
    PARTITION BY run, record_key
    ORDER BY vol_5g DESC, vol_4g DESC, line_type DESC, main_tp DESC, tariff_profile DESC
) = 1
