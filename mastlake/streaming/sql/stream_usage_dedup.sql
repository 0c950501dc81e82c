SELECT DISTINCT * EXCLUDE (file_id, file_arriving_date, insertion_dt)
FROM session_usage
WHERE timeoffirstusage <> 'timeOfFirstUsage'
