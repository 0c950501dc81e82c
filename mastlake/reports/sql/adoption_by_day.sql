-- uses: subscriber_records
SELECT *, sum(new_5g) OVER (ORDER BY usage_day)::BIGINT AS total_5g, active_5g / active AS share_5g
FROM (
    SELECT usage_day, count(DISTINCT servedimsi) AS active,
           count(DISTINCT servedimsi) FILTER (feed = 'session') AS active_5g,
           count(DISTINCT servedimsi) FILTER (usage_day = first_5g_day) AS new_5g
    FROM subscriber_records
    GROUP BY usage_day
)
