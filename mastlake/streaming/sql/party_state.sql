-- The party table after the load and all messages, with each streamed row's last offset and count.
-- uses: party_change_stream
SELECT id, first_name, last_name, city, wilaya, msisdn, segmentation_category,
       msg_offset AS last_offset, count(*) OVER (PARTITION BY id) AS messages
FROM party_change_stream
WHERE id <> ''
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)
UNION ALL
SELECT *, NULL, 0
FROM party_extract ANTI JOIN (SELECT id FROM party_change_stream WHERE id <> '') USING (id)
