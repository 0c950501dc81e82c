-- uses: party_sync
WITH provinces AS (
    SELECT code_wilaya AS wilaya_code, wilaya AS wilaya_name
    FROM cell_sites
    WHERE regexp_full_match(code_wilaya, '[0-9]{2}') AND wilaya IS NOT NULL
    GROUP BY code_wilaya, wilaya
    QUALIFY row_number() OVER (PARTITION BY code_wilaya ORDER BY count(*) DESC, wilaya) = 1
)
SELECT id, wilaya, wilaya_code, wilaya_name
FROM (
    SELECT id, wilaya, coalesce(
        (SELECT wilaya_code FROM provinces WHERE wilaya_code = trim(wilaya, ' ')),
        (SELECT min(wilaya_code) FROM provinces WHERE lower(wilaya_name) = lower(trim(wilaya, ' ')))
    ) AS wilaya_code
    FROM party_sync
)
LEFT JOIN provinces USING (wilaya_code)
