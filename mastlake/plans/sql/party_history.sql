-- uses: party_change_stream
SELECT id, first_name, last_name, city, wilaya, msisdn, segmentation_category,
       row_number() OVER in_order AS version_no, msg_offset AS from_offset,
       lead(msg_offset) OVER in_order AS to_offset, msg_ts AS changed_ts
FROM (
    SELECT *, [first_name, last_name, city, wilaya, msisdn, segmentation_category] AS state
    FROM party_change_stream
    WHERE id <> ''
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY msg_offset)
)
WINDOW in_order AS (PARTITION BY id ORDER BY msg_offset)
