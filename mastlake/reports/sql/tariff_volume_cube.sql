-- uses: enrich_session_usage, enrich_slot_usage
SELECT line_type, main_tp, tariff_profile, count(DISTINCT servedimsi) AS subscribers,
       sum(CASE WHEN is_5g THEN 0 ELSE volume END)::BIGINT AS vol_4g,
       sum(CASE WHEN is_5g THEN volume ELSE 0 END)::BIGINT AS vol_5g
FROM (
    SELECT coalesce(line_type, 'UNKNOWN') AS line_type, coalesce(main_tp, 'UNKNOWN') AS main_tp,
           coalesce(tariff_profile, 'UNKNOWN') AS tariff_profile, servedimsi, is_5g,
           coalesce(uplink_vol, 0) + coalesce(downlink_vol, 0) AS volume
    FROM (SELECT *, true AS is_5g FROM enrich_session_usage
          UNION ALL SELECT *, line_type = '5G' FROM enrich_slot_usage)
)
GROUP BY CUBE (line_type, main_tp, tariff_profile)
HAVING count(*) > 0
