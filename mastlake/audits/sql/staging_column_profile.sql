SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT 'session_usage' AS table_name, *
    FROM session_usage UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'slot_usage', * FROM slot_usage UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'offers', * FROM offers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cell_sites', * FROM cell_sites UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY table_name, column_name
