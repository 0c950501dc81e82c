-- uses: slot_numbers
SELECT nullif(servedimsi, '') AS servedimsi, nullif(chargingid, '') AS chargingid,
       nullif(cell_id, '') AS cell_id, slot_no::INT AS slot_no,
       CASE WHEN strftime(try_cast(opened AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = opened
            THEN try_cast(opened AS TIMESTAMP) END AS start_ts,
       CASE WHEN strftime(try_cast(closed AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = closed
            THEN try_cast(closed AS TIMESTAMP) END AS end_ts,
       date_diff('second', start_ts, end_ts) AS seconds,
       coalesce(up, 0) AS uplink, coalesce(down, 0) AS downlink
FROM (
    SELECT servedimsi, chargingid, cell_id, unnest(range(50)) AS slot_no,
           unnest(texts[1:50]) AS up_text, unnest(texts[51:100]) AS down_text,
           unnest(numbers[1:50]) AS up, unnest(numbers[51:100]) AS down,
           unnest(list_value(*COLUMNS('^ranstarttime'))) AS opened,
           unnest(list_value(*COLUMNS('^ranendtime'))) AS closed
    FROM slot_numbers
    WHERE offering_id <> 'OFFERING_ID' AND file_arriving_date <> 'File_Arriving_Date'
)
WHERE coalesce(up_text, down_text, opened, closed) IS NOT NULL
