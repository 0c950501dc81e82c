-- uses: measured_usage, offer_lookup, cell_lookup
SELECT '2026-06-01' AS date, servedimsi, offering_id, cell_id,
       CASE WHEN servedimsi IN (SELECT servedimsi FROM measured_usage WHERE feed = 'session' AND is_valid)
            THEN '5G' ELSE line_type END AS line_type,
       main_tp, tariff_profile, uplink AS uplink_vol, downlink AS downlink_vol,
       region, wilaya, commune, longitude, latitude
FROM measured_usage
JOIN offer_lookup USING (offering_id)
LEFT JOIN cell_lookup USING (cell_id)
WHERE feed = 'slot' AND is_valid AND offer_lookup.line_type IN ('3G', '4G', '5G')
