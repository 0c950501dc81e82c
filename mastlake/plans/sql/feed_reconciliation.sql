-- uses: enrich_session_usage, enrich_slot_usage
WITH enriched AS (
    SELECT *, count(region) OVER (
               PARTITION BY is_session, servedimsi, region, wilaya, commune, longitude, latitude
           ) AS rows_there
    FROM (SELECT true AS is_session, * FROM enrich_session_usage
          UNION ALL SELECT false, * FROM enrich_slot_usage)
    WHERE servedimsi IS NOT NULL
),
feeds AS (
    SELECT is_session, servedimsi, count(*) AS row_count,
           sum(uplink_vol)::BIGINT AS uplink, sum(downlink_vol)::BIGINT AS downlink,
           sum(CASE WHEN line_type = '5G' THEN 0 ELSE uplink_vol + downlink_vol END)::BIGINT AS on_4g,
           sum(CASE WHEN line_type = '5G' THEN uplink_vol + downlink_vol ELSE 0 END)::BIGINT AS on_5g,
           first(wilaya ORDER BY rows_there DESC, region, wilaya NULLS FIRST)
               FILTER (region IS NOT NULL) AS usual_wilaya
    FROM enriched
    GROUP BY is_session, servedimsi
)
SELECT servedimsi,
       CASE WHEN t.row_count IS NULL THEN 'session' WHEN s.row_count IS NULL THEN 'slot' ELSE 'both'
       END AS presence,
       coalesce(s.row_count, 0) AS session_rows, coalesce(t.row_count, 0) AS slot_rows,
       s.uplink AS session_uplink, s.downlink AS session_downlink, t.on_4g AS slot_4g, t.on_5g AS slot_5g,
       s.usual_wilaya AS session_wilaya, t.usual_wilaya AS slot_wilaya
FROM (SELECT * FROM feeds WHERE is_session) AS s
FULL JOIN (SELECT * FROM feeds WHERE NOT is_session) AS t USING (servedimsi)
