-- uses: subscriber_records
WITH uses AS (
    SELECT servedimsi, date_trunc('week', first_5g_day)::DATE AS cohort_week,
           ((usage_day - cohort_week) // 7)::INT AS weeks_since
    FROM subscriber_records
    WHERE feed = 'session'
)
SELECT cohort_week, weeks_since, cohort_size, count(DISTINCT servedimsi) AS retained,
       retained / cohort_size AS retention
FROM uses
JOIN (SELECT cohort_week, count(DISTINCT servedimsi) AS cohort_size FROM uses GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
