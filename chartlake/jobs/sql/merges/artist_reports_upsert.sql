-- The stored artists with the latest reports merged in.
-- uses: latest_reports
WITH reports AS (
    SELECT * FROM latest_reports WHERE artist_name <> ''
), highest AS (
    SELECT coalesce(max(artist_id[2:]::HUGEINT), 0) AS number
    FROM artists
    WHERE regexp_full_match(artist_id, 'A\d+')
)
SELECT a.* REPLACE (
           coalesce(r.monthly_listeners, a.monthly_listeners) AS monthly_listeners,
           coalesce(r.followers, a.followers) AS followers,
           coalesce(r.latest_release_year, a.latest_release_year) AS latest_release_year,
           coalesce(r.latest_release_month, a.latest_release_month) AS latest_release_month
       ),
       if(r.artist_name IS NULL, 'kept', 'matched') AS change
FROM artists a LEFT JOIN reports r ON r.artist_name = a.artist_name
UNION ALL BY NAME
SELECT *, 'inserted' AS change,
       printf('A%04d', (FROM highest) + row_number() OVER (ORDER BY artist_name)) AS artist_id
FROM reports ANTI JOIN artists USING (artist_name)
