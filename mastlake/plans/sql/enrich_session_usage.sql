-- uses: measured_usage, offer_lookup, cell_lookup
SELECT '2026-06-01' AS date, servedimsi, offering_id, cell_id, line_type, main_tp, tariff_profile,
       uplink AS uplink_vol, downlink AS downlink_vol, region, wilaya, commune, longitude, latitude
FROM measured_usage
JOIN offer_lookup USING (offering_id)
LEFT JOIN cell_lookup USING (cell_id)
WHERE feed = 'session' AND is_valid
