-- The current cells, each marked with whether its site has 5G.
-- uses: current_cells
SELECT *, coalesce(site_id IN (SELECT site_id FROM current_cells WHERE technologie = '5G'), false)
              AS site_has_5g
FROM current_cells
