WITH layouts (feed, separator, fields, header_word) AS (
    VALUES ('session', '|', 29, 'FILE_ID'), ('slot', chr(9), 218, 'FILE_ID'),
           ('offers', '|', 24, 'OFR_ID'), ('cell_sites', '|', 18, 'CELL_SITE_ID')
),
lines AS (
    SELECT feed, file_name, line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_first,
           string_split(line_text, separator) AS parts,
           CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
                WHEN replace(parts[1], '"', '') = header_word THEN 'header'
                WHEN len(parts) < fields THEN 'short'
                WHEN len(parts) > fields THEN 'long' ELSE 'good' END AS kind
    FROM (SELECT * FROM usage_file_lines UNION ALL SELECT * FROM lookup_file_lines)
    JOIN layouts USING (feed)
)
SELECT feed, file_name, bool_or(is_first AND kind = 'header') AS has_header,
       count(*) FILTER (NOT is_first AND kind = 'blank') AS blank_lines,
       count(*) FILTER (NOT is_first AND kind = 'header') AS header_lines,
       count(*) FILTER (NOT is_first AND kind = 'short') AS short_lines,
       count(*) FILTER (NOT is_first AND kind = 'long') AS long_lines,
       count(*) FILTER (NOT is_first AND kind = 'good') AS good_lines
FROM lines
GROUP BY feed, file_name
