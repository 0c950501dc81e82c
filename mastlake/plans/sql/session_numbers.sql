-- Raw session rows with their charged and carried volumes read as numbers, null if unreadable.
SELECT *, list_transform(
    list_transform(
        [datavolumefbcuplink, datavolumefbcdownlink, datavolumegprsuplink, datavolumegprsdownlink],
        lambda v: regexp_replace(v, '\.00$', '')),
    lambda v: CASE
        WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(split_part(v, '.', 1) AS BIGINT)
        WHEN regexp_full_match(v, '[+-]?\.[0-9]+') THEN 0
    END) AS numbers
FROM session_usage
