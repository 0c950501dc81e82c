SELECT ofr_id, line_type, main_tp, tariff_profile,
       coalesce(record_deleted_flag = '1', false) AS is_deleted,
       count(*) OVER (PARTITION BY ofr_id) AS source_rows
FROM (SELECT replace(COLUMNS(*), '"', '') FROM offers)
WHERE ofr_id NOT IN ('', 'OFR_ID')
QUALIFY row_number() OVER (
    PARTITION BY ofr_id
    ORDER BY start_date DESC, line_type DESC, main_tp DESC, tariff_profile DESC, record_deleted_flag DESC
) = 1
