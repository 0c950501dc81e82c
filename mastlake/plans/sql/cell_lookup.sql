-- The cell rows that the KPI matches.
SELECT id AS cell_id, region, wilaya, commune,
       try_cast(longitude AS FLOAT) AS longitude, try_cast(altitude AS FLOAT) AS latitude
FROM cell_sites
WHERE id <> 'ID'
