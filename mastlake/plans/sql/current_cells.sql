SELECT id AS cell_id, cell_site_id AS site_id, technologie, region, wilaya, commune, start_date,
       CASE WHEN located THEN try_cast(longitude AS DOUBLE) END AS longitude,
       CASE WHEN located THEN try_cast(altitude AS DOUBLE) END AS latitude
FROM (
    SELECT *, regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(altitude, '[+-]?[0-9]+(\.[0-9]+)?')
              AND abs(try_cast(longitude AS DOUBLE)) <= 180
              AND abs(try_cast(altitude AS DOUBLE)) <= 90 AS located
    FROM cell_sites
    WHERE id NOT IN ('', 'ID')
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY start_date DESC, update_dttm DESC, cell_site_id DESC, technologie DESC, bsc DESC,
                 cell_name DESC, commune DESC, wilaya DESC, region DESC, code DESC, longitude DESC,
                 altitude DESC
    ) = 1
)
