-- uses: message_documents
SELECT msg_offset, msg_ts,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
            WHEN document IS NULL THEN 'malformed' ELSE 'no_id' END AS reason,
       octet_length(payload) AS payload_bytes
FROM message_documents
WHERE coalesce(json_extract_string(document, '/customer/id'), '') = ''
