-- uses: enrich_slot_usage
SELECT servedimsi, line_type, count(*) AS records,
       sum(uplink_vol)::BIGINT AS uplink, sum(downlink_vol)::BIGINT AS downlink
FROM enrich_slot_usage
GROUP BY servedimsi, line_type
