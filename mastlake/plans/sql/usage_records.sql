-- uses: measured_usage
SELECT feed, nullif(servedimsi, '') AS servedimsi, nullif(servedmsisdn, '') AS servedmsisdn,
       CASE WHEN regexp_full_match(handset[:14], '[0-9]{14}') THEN nullif(handset[:14], repeat('0', 14))
       END AS device,
       nullif(offering_id, '') AS offering_id, nullif(cell_id, '') AS cell_id,
       nullif(chargingid, '') AS chargingid, usage_ts, usage_ts::DATE AS usage_day,
       coalesce(uplink, 0) AS uplink, coalesce(downlink, 0) AS downlink, volume
FROM measured_usage
WHERE is_valid
