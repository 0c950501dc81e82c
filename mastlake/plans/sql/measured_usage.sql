-- Every row of both feeds, valid or not, with its time and volumes.
-- uses: session_numbers, slot_numbers
SELECT *, NOT is_header AND NOT lacks_field AS is_valid,
       coalesce(uplink, 0) + coalesce(downlink, 0) AS volume,
       CASE WHEN strftime(try_cast(used AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = used
            THEN try_cast(used AS TIMESTAMP) END AS usage_ts
FROM (
    SELECT 'session' AS feed, servedimsi, servedmsisdn, servedimeisv AS handset, offering_id, cell_id,
           chargingid, insertion_dt, file_arriving_date, timeoffirstusage AS used,
           numbers[1] AS uplink, numbers[2] AS downlink,
           coalesce(timeoffirstusage = 'timeOfFirstUsage', false) AS is_header,
           timeoffirstusage IS NULL AS lacks_field
    FROM session_numbers
    UNION ALL
    SELECT 'slot', servedimsi, servedmsisdn, servedimei, offering_id, cell_id,
           chargingid, insertion_dt, file_arriving_date, ranstarttime0,
           coalesce(list_sum(numbers[1:50]), 0)::BIGINT, coalesce(list_sum(numbers[51:100]), 0)::BIGINT,
           coalesce(offering_id = 'OFFERING_ID' OR file_arriving_date = 'File_Arriving_Date', false),
           offering_id IS NULL OR file_arriving_date IS NULL
    FROM slot_numbers
)
