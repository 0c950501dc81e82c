-- uses: site_cells, usage_records
SELECT wilaya, count(DISTINCT site_id) AS sites, count(DISTINCT site_id) FILTER (site_has_5g) AS sites_5g,
       count(DISTINCT servedimsi) AS subscribers, count(DISTINCT servedimsi) FILTER (site_has_5g) AS covered,
       covered / nullif(subscribers, 0) AS coverage
FROM site_cells LEFT JOIN usage_records USING (cell_id)
WHERE wilaya IS NOT NULL
GROUP BY wilaya
