-- uses: session_numbers
SELECT ratinggroup, count(*) AS records, count(gprs - fbc) AS comparable,
       coalesce(sum(gprs) FILTER (fbc IS NOT NULL), 0)::BIGINT AS carried,
       coalesce(sum(fbc) FILTER (gprs IS NOT NULL), 0)::BIGINT AS charged,
       count(*) FILTER (gprs > fbc) AS undercharged,
       coalesce(sum(gprs - fbc) FILTER (gprs > fbc), 0)::BIGINT AS unrated
FROM (SELECT *, numbers[1] + numbers[2] AS fbc, numbers[3] + numbers[4] AS gprs FROM session_numbers)
WHERE timeoffirstusage <> 'timeOfFirstUsage'
GROUP BY ratinggroup
