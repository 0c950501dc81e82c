-- uses: usage_records
SELECT left(device, 8) AS model, count(DISTINCT device) AS devices, count(DISTINCT servedimsi) AS subscribers,
       count(DISTINCT servedimsi) FILTER (feed = 'session') AS subscribers_5g,
       count(DISTINCT servedimsi) FILTER (NOT ever_on_5g) AS never_5g,
       subscribers_5g / subscribers AS share_5g
FROM (SELECT *, bool_or(feed = 'session') OVER (PARTITION BY servedimsi) AS ever_on_5g FROM usage_records)
WHERE servedimsi IS NOT NULL AND device IS NOT NULL
GROUP BY model
