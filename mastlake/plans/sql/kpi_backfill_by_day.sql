-- uses: kpi_runs
SELECT * EXCLUDE (run) FROM kpi_runs WHERE run = 'all by day'
