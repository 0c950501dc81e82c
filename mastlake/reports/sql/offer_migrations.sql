-- uses: subscriber_records, current_offers
WITH daily AS (
    SELECT servedimsi, usage_day, ofr_id, line_type
    FROM subscriber_records JOIN current_offers ON ofr_id = offering_id
    GROUP BY servedimsi, usage_day, ofr_id, line_type
    QUALIFY row_number() OVER (PARTITION BY servedimsi, usage_day ORDER BY count(*) DESC, ofr_id) = 1
)
SELECT from_offer, to_offer, from_line_type, to_line_type, count(*) AS moves,
       count(DISTINCT servedimsi) AS subscribers
FROM (
    SELECT servedimsi, lag(ofr_id) OVER by_day AS from_offer, ofr_id AS to_offer,
           lag(line_type) OVER by_day AS from_line_type, line_type AS to_line_type
    FROM daily
    WINDOW by_day AS (PARTITION BY servedimsi ORDER BY usage_day)
)
WHERE from_offer <> to_offer
GROUP BY ALL
