-- uses: usage_records
SELECT feed, servedimsi, usage_ts, offering_id, cell_id, volume,
       line_type, main_tp, tariff_profile, technologie, region, wilaya, commune
FROM (SELECT *, usage_day::VARCHAR AS day, row_number() OVER () AS record_no FROM usage_records) AS r
LEFT JOIN (SELECT replace(COLUMNS(*), '"', '') FROM offers) AS o
    ON o.ofr_id = r.offering_id AND o.record_deleted_flag IS DISTINCT FROM '1'
    AND r.day BETWEEN coalesce(o.start_date, '') AND coalesce(nullif(o.end_date, ''), r.day)
LEFT JOIN cell_sites AS c
    ON c.id = r.cell_id
    AND r.day BETWEEN coalesce(c.start_date, '') AND coalesce(nullif(c.end_date, ''), r.day)
QUALIFY row_number() OVER (
    PARTITION BY record_no
    ORDER BY o.start_date DESC, line_type DESC, main_tp DESC, tariff_profile DESC,
             c.start_date DESC, technologie DESC, region DESC, wilaya DESC, commune DESC
) = 1
