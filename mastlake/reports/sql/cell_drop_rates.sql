-- uses: current_cells
WITH closings AS (
    SELECT 'session' AS feed, servedimsi, chargingid, timeoffirstusage AS time, cell_id, causeforrecclosing
    FROM session_usage WHERE timeoffirstusage <> 'timeOfFirstUsage'
    UNION ALL
    SELECT 'slot', servedimsi, chargingid, ranstarttime0, cell_id, causeforrecclosing
    FROM slot_usage WHERE offering_id <> 'OFFERING_ID' AND file_arriving_date <> 'File_Arriving_Date'
),
last_closings AS (
    SELECT cell, causeforrecclosing = '4' AS is_drop
    FROM (
        SELECT feed, causeforrecclosing, nullif(servedimsi, '') AS sim, nullif(chargingid, '') AS charge,
               nullif(cell_id, '') AS cell,
               if(regexp_full_match(time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), try_cast(time AS TIMESTAMP), NULL) AS ts
        FROM closings WHERE causeforrecclosing IN ('0', '4')
    )
    QUALIFY row_number() OVER (
        PARTITION BY feed, sim, charge, if(sim IS NULL OR charge IS NULL, (ts, cell), NULL)
        ORDER BY ts DESC NULLS LAST, causeforrecclosing DESC, cell DESC NULLS LAST
    ) = 1
),
endings AS (
    SELECT cell_id, technologie, wilaya, is_drop FROM last_closings JOIN current_cells ON cell = cell_id
)
SELECT *,
       dropped >= 5 AND drop_rate - usual_rate > 3 * sqrt(usual_rate * (1 - usual_rate) / ended)
           AS is_degraded
FROM (
    SELECT cell_id, technologie, wilaya, count(*) AS ended, count(*) FILTER (is_drop) AS dropped,
           avg(is_drop::INT) AS drop_rate,
           (SELECT avg(is_drop::INT) FROM endings WHERE technologie IS NOT DISTINCT FROM e.technologie)
               AS usual_rate
    FROM endings AS e
    GROUP BY cell_id, technologie, wilaya
)
