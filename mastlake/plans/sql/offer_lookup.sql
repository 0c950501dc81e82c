-- The offer rows that the KPI matches.
SELECT replace(ofr_id, '"', '') AS offering_id, replace(line_type, '"', '') AS line_type,
       replace(main_tp, '"', '') AS main_tp, replace(tariff_profile, '"', '') AS tariff_profile
FROM offers
WHERE offering_id NOT IN ('', 'OFR_ID')
