-- uses: party_state
SELECT wilaya, segmentation_category, count(*) AS parties, count(last_offset) AS streamed
FROM party_state
GROUP BY ALL
