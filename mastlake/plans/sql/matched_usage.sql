-- Valid usage once for every admitting offer row and matching cell row, before promotion.
-- uses: measured_usage, offer_lookup, cell_lookup
SELECT *
FROM measured_usage
JOIN offer_lookup USING (offering_id)
LEFT JOIN cell_lookup USING (cell_id)
WHERE is_valid AND (feed = 'session' OR line_type IN ('3G', '4G', '5G'))
