-- uses: kpi_daily_subscriber, party_sync, usage_records
WITH phones AS (
    SELECT servedimsi, right(regexp_replace(servedmsisdn, '[^0-9]', '', 'g'), 9) AS phone
    FROM usage_records
    WHERE length(phone) = 9
    GROUP BY servedimsi, phone
    QUALIFY row_number() OVER (PARTITION BY servedimsi ORDER BY count(*) DESC, phone) = 1
),
customers AS (
    SELECT segmentation_category, right(regexp_replace(msisdn, '[^0-9]', '', 'g'), 9) AS phone
    FROM party_sync
    QUALIFY row_number() OVER (
        PARTITION BY phone ORDER BY id NULLS LAST, segmentation_category NULLS LAST
    ) = 1
)
SELECT customers.phone IS NOT NULL AS matched, segmentation_category, count(*) AS subscribers,
       count(*) FILTER (vol_5g > 0) AS subscribers_5g,
       sum(vol_4g)::BIGINT AS vol_4g, sum(vol_5g)::BIGINT AS vol_5g
FROM kpi_daily_subscriber
LEFT JOIN phones USING (servedimsi)
LEFT JOIN customers ON customers.phone = phones.phone
WHERE servedimsi IS NOT NULL
GROUP BY ALL
