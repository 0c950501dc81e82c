-- uses: usage_records, offer_lookup, cell_lookup
SELECT lookup, key_value, lookup_rows, count(*) AS records, sum(volume)::BIGINT AS volume,
       count(DISTINCT servedimsi) AS subscribers
FROM (
    SELECT 'offer' AS lookup, offering_id AS key_value, volume, servedimsi,
           (SELECT count(*) FROM offer_lookup AS o WHERE o.offering_id = r.offering_id) AS lookup_rows
    FROM usage_records AS r
    UNION ALL
    SELECT 'cell', cell_id, volume, servedimsi,
           (SELECT count(*) FROM cell_lookup AS c WHERE c.cell_id = r.cell_id)
    FROM usage_records AS r
)
WHERE key_value IS NOT NULL AND lookup_rows <> 1
GROUP BY ALL
