-- uses: kpi_backfill_by_day
WITH days AS (
    SELECT *, date_trunc('week', date::DATE)::DATE AS week_start,
           count(wilaya) OVER (PARTITION BY servedimsi, week_start, wilaya) AS days_there
    FROM kpi_backfill_by_day
    WHERE servedimsi IS NOT NULL
),
weeks AS (
    SELECT week_start, servedimsi, count(*)::INT AS active_days,
           (count(*) FILTER (days.vol_5g > 0))::INT AS days_5g,
           sum(days.vol_4g)::BIGINT AS vol_4g, sum(days.vol_5g)::BIGINT AS vol_5g,
           first(days.wilaya ORDER BY days_there DESC, days.wilaya) AS wilaya
    FROM days
    GROUP BY week_start, servedimsi
)
SELECT w.*, w.vol_4g + w.vol_5g - p.vol_4g - p.vol_5g AS volume_change
FROM weeks AS w
LEFT JOIN weeks AS p ON p.servedimsi = w.servedimsi AND p.week_start = w.week_start - 7
