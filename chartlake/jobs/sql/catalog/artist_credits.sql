-- The credits of each track's most popular export row.
-- uses: export_credits, catalog_dedup
SELECT track_id, credit_no, artist_name
FROM export_credits
WHERE row_no IN (SELECT row_no FROM catalog_dedup)
