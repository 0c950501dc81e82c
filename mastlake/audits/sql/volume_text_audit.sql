-- uses: session_numbers, slot_numbers
WITH fields (feed, direction, text, number) AS (
    SELECT 'session', 'uplink', datavolumefbcuplink, numbers[1] FROM session_numbers
    UNION ALL SELECT 'session', 'downlink', datavolumefbcdownlink, numbers[2] FROM session_numbers
    UNION ALL SELECT 'slot', 'uplink', unnest(texts[1:50]), unnest(numbers[1:50]) FROM slot_numbers
    UNION ALL SELECT 'slot', 'downlink', unnest(texts[51:100]), unnest(numbers[51:100]) FROM slot_numbers
)
SELECT feed, direction,
       CASE WHEN text IS NULL THEN 'null'
            WHEN text = '' THEN 'empty'
            WHEN number IS NULL THEN 'unreadable'
            WHEN number < 0 THEN 'negative'
            WHEN feed = 'session' AND regexp_full_match(text, '[0-9]+(\.00)?') THEN 'clean'
            WHEN feed = 'slot' AND regexp_full_match(text, '[0-9]+(,00)?') THEN 'clean'
            ELSE 'irregular' END AS kind,
       count(*) AS fields, min(text) AS example
FROM fields
GROUP BY ALL
