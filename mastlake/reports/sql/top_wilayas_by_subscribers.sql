-- uses: kpi_daily_subscriber
SELECT row_number() OVER (ORDER BY count(DISTINCT servedimsi) DESC, wilaya)::INT AS position,
       wilaya, count(DISTINCT servedimsi) AS subscribers
FROM kpi_daily_subscriber
WHERE wilaya IS NOT NULL AND servedimsi IS NOT NULL
GROUP BY wilaya
QUALIFY position <= 15
