-- uses: matched_usage
SELECT servedimsi, feed, region, wilaya, commune, longitude, latitude, count(*) AS records
FROM matched_usage
WHERE servedimsi IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
