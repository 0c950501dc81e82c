-- uses: subscriber_records
SELECT first_5g_day, count(*) AS subscribers, sum(earlier)::BIGINT AS volume_before,
       sum(later)::BIGINT AS volume_after, count(*) FILTER (later > earlier) AS grew,
       volume_after / nullif(volume_before, 0) AS ratio
FROM (
    SELECT servedimsi, first_5g_day,
           coalesce(sum(volume) FILTER (first_5g_day - usage_day BETWEEN 1 AND 7), 0) AS earlier,
           coalesce(sum(volume) FILTER (usage_day - first_5g_day BETWEEN 1 AND 7), 0) AS later
    FROM subscriber_records
    GROUP BY ALL
)
WHERE first_5g_day - 7 >= (SELECT min(usage_day) FROM subscriber_records)
  AND first_5g_day + 7 <= (SELECT max(usage_day) FROM subscriber_records)
GROUP BY first_5g_day
