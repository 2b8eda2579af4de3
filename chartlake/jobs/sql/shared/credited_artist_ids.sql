-- The id of every name that is credited on a catalog track.
-- uses: artist_credits
SELECT artist_name, printf('A%04d', row_number() OVER (ORDER BY artist_name)) AS artist_id
FROM (SELECT DISTINCT artist_name FROM artist_credits)
