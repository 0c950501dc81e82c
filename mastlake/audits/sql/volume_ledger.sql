-- uses: measured_usage, offer_lookup, enrich_session_usage, enrich_slot_usage
SELECT feed, outcome, count(*) AS records, sum(volume)::BIGINT AS volume,
       CASE WHEN outcome <> 'accepted' THEN 0
            WHEN feed = 'slot' THEN (SELECT sum(uplink_vol + downlink_vol) FROM enrich_slot_usage)
            ELSE (SELECT sum(coalesce(uplink_vol, 0) + coalesce(downlink_vol, 0)) FROM enrich_session_usage)
       END::BIGINT AS counted_volume
FROM (
    SELECT feed, volume,
           CASE WHEN is_header THEN 'header'
                WHEN lacks_field THEN 'missing_field'
                WHEN NOT coalesce(offering_id IN (SELECT offering_id FROM offer_lookup), false)
                    THEN 'no_offer'
                WHEN feed = 'slot' AND offering_id NOT IN (
                    SELECT offering_id FROM offer_lookup WHERE line_type IN ('3G', '4G', '5G'))
                    THEN 'line_type'
                ELSE 'accepted' END AS outcome
    FROM measured_usage
)
GROUP BY feed, outcome
