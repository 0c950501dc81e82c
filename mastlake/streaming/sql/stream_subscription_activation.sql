-- uses: party_change_stream, usage_records
SELECT msg_offset, id, msg_ts, min(usage_ts) AS first_use, count(usage_ts) AS records
FROM (SELECT *, right(regexp_replace(msisdn, '[^0-9]', '', 'g'), 9) AS phone FROM party_change_stream) AS m
LEFT JOIN (
    SELECT usage_ts, right(regexp_replace(servedmsisdn, '[^0-9]', '', 'g'), 9) AS phone
    FROM usage_records
    WHERE feed = 'session'
) AS u ON u.phone = m.phone AND usage_ts BETWEEN msg_ts AND msg_ts + INTERVAL 24 HOURS
WHERE id <> '' AND length(m.phone) = 9
GROUP BY ALL
