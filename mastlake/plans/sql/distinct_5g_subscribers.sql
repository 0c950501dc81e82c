SELECT DISTINCT servedimsi
FROM session_usage
WHERE timeoffirstusage <> 'timeOfFirstUsage' AND servedimsi IS NOT NULL
