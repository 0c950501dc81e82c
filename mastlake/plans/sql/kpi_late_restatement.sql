-- uses: kpi_runs
SELECT record_key, n.date, n.servedimsi, o.vol_4g AS old_vol_4g, o.vol_5g AS old_vol_5g, n.vol_4g, n.vol_5g
FROM (SELECT * FROM kpi_runs WHERE run = 'all by day') AS n
LEFT JOIN (SELECT * FROM kpi_runs WHERE run = 'early by day') AS o USING (record_key)
WHERE n.date < '2026-05-25' AND (o.date IS NULL OR o.vol_4g <> n.vol_4g OR o.vol_5g <> n.vol_5g)
