-- Raw slot rows with their 100 volumes as texts and numbers: 50 uplinks, then 50 downlinks.
SELECT *, list_transform(
    list_transform(texts, lambda v: replace(v, ',00', '')),
    lambda v: CASE
        WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(split_part(v, '.', 1) AS BIGINT)
        WHEN regexp_full_match(v, '[+-]?\.[0-9]+') THEN 0
    END) AS numbers
FROM (
    SELECT *, uplinks || list_value(*COLUMNS('^datavolumedownlink')) AS texts
    FROM (SELECT *, list_value(*COLUMNS('^datavolumeuplink')) AS uplinks FROM slot_usage)
)
