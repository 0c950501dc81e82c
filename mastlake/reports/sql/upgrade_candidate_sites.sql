-- uses: site_cells, usage_records
SELECT region, row_number() OVER (PARTITION BY region ORDER BY sum(r.volume) DESC, site_id)::INT AS position,
       site_id, count(DISTINCT servedimsi) AS subscribers_5g, sum(r.volume)::BIGINT AS volume
FROM usage_records AS r JOIN site_cells USING (cell_id)
WHERE servedimsi IN (SELECT servedimsi FROM usage_records WHERE feed = 'session')
  AND site_id IS NOT NULL AND region IS NOT NULL AND NOT site_has_5g
GROUP BY region, site_id
QUALIFY position <= 20
