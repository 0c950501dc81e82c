-- uses: kpi_runs
SELECT * EXCLUDE (run) REPLACE ('2026-05-31' AS date, concat_ws('_', '2026-05-31', servedimsi) AS record_key)
FROM kpi_runs
WHERE run = 'early'
UNION ALL
SELECT * EXCLUDE (run)
FROM kpi_runs
WHERE run IN ('early', 'later')
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY run = 'later' DESC) = 1
