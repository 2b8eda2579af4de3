-- The 500 most popular different tracks.
-- uses: catalog_dedup
SELECT row_number() OVER (ORDER BY popularity DESC, row_no) AS position, * EXCLUDE (row_no)
FROM catalog_dedup
WHERE popularity IS NOT NULL
QUALIFY position <= 500
