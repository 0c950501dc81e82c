-- uses: party_sync
SELECT row_number() OVER (ORDER BY count(DISTINCT id) DESC, wilaya)::INT AS position,
       wilaya, count(DISTINCT id) AS parties
FROM party_sync
WHERE wilaya IS NOT NULL AND id IS NOT NULL
GROUP BY wilaya
QUALIFY position <= 15
