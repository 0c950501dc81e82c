-- uses: message_documents
SELECT msg_offset, msg_ts,
       json_extract_string(document, '/customer/id') AS id,
       json_extract_string(document, '/customer/first-name') AS first_name,
       json_extract_string(document, '/customer/last-name') AS last_name,
       json_extract_string(document, '/customer/legal-address/city') AS city,
       left(json_extract_string(document, '/customer/legal-address/postal-code'), 2) AS wilaya,
       json_extract_string(document, '/subscription/msisdn') AS msisdn,
       json_extract_string(document, '/customer/segmentation-category') AS segmentation_category
FROM message_documents
