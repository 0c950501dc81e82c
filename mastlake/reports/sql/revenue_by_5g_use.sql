-- uses: party_sync, usage_records
WITH updates AS (
    SELECT document ->> '/customer/id' AS id, nullif(document ->> '/payment/id', '') AS payment_id,
           document ->> '/created-at' AS changed, try_cast(document ->> '/payment/amount' AS DECIMAL(20, 2)) AS amount,
           lower(trim(document ->> '/payment/status')) AS status, min(msg_offset) AS first_offset
    FROM (SELECT msg_offset, try(decode(payload)) AS text, if(json_valid(text), text, NULL) AS document
          FROM payment_messages)
    GROUP BY ALL
),
payers AS (
    SELECT id, bool_or(status = 'settled') AS has_paid, trunc(sum(if(status = 'settled', amount, 0))) AS paid
    FROM (
        SELECT * FROM updates
        WHERE id <> '' AND status <> '' AND amount IS NOT NULL AND try_cast(changed AS TIMESTAMP) IS NOT NULL
          AND regexp_full_match(changed, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        QUALIFY payment_id IS NULL
             OR row_number() OVER (PARTITION BY payment_id ORDER BY changed DESC, first_offset DESC) = 1
    )
    GROUP BY id
),
customers AS (
    SELECT id, segmentation_category, right(regexp_replace(msisdn, '[^0-9]', '', 'g'), 9) AS phone
    FROM party_sync
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY segmentation_category NULLS LAST, msisdn NULLS LAST) = 1
),
phones AS (
    SELECT right(regexp_replace(servedmsisdn, '[^0-9]', '', 'g'), 9) AS phone, bool_or(feed = 'session') AS on_5g
    FROM usage_records
    WHERE length(phone) = 9
    GROUP BY phone
)
SELECT CASE WHEN customers.id IS NULL THEN 'no_party' WHEN on_5g THEN '5G' WHEN NOT on_5g THEN 'older'
            ELSE 'no_usage' END AS usage_class,
       segmentation_category, count(*) AS customers, count(*) FILTER (has_paid) AS payers,
       sum(coalesce(paid, 0))::BIGINT AS revenue, avg(coalesce(paid, 0)) AS revenue_per_customer
FROM customers
FULL JOIN payers ON payers.id = customers.id
LEFT JOIN phones USING (phone)
GROUP BY ALL
