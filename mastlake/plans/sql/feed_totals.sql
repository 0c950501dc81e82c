-- uses: matched_usage, location_counts
SELECT servedimsi, feed, totals.records, uplink, downlink,
       tariff[1] AS line_type, tariff[2] AS main_tp, tariff[3] AS tariff_profile,
       region, wilaya, commune, longitude, latitude
FROM (
    SELECT servedimsi, feed, count(*) AS records,
           sum(uplink)::BIGINT AS uplink, sum(downlink)::BIGINT AS downlink,
           first([line_type, main_tp, tariff_profile]
                 ORDER BY line_type NULLS FIRST, main_tp NULLS FIRST, tariff_profile NULLS FIRST) AS tariff
    FROM matched_usage
    GROUP BY servedimsi, feed
) AS totals
LEFT JOIN (
    SELECT *
    FROM location_counts
    QUALIFY row_number() OVER (
        PARTITION BY servedimsi, feed
        ORDER BY records DESC, region, wilaya NULLS FIRST, commune NULLS FIRST,
                 longitude NULLS FIRST, latitude NULLS FIRST
    ) = 1
) USING (servedimsi, feed)
