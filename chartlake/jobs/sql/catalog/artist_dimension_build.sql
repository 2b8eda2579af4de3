-- One row per credited name, with its commonest genre, mean popularity and latest audience.
-- uses: artist_credits, catalog_dedup, credited_artist_ids, latest_reports
WITH credits AS (
    SELECT artist_name, track_genre, popularity
    FROM artist_credits JOIN catalog_dedup USING (track_id)
), genres AS (
    SELECT artist_name, track_genre AS primary_genre
    FROM credits
    WHERE track_genre IS NOT NULL
    GROUP BY artist_name, track_genre
    QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, track_genre) = 1
), ratings AS (
    SELECT artist_name, avg(popularity) AS avg_popularity FROM credits GROUP BY ALL
)
SELECT artist_id, artist_name, primary_genre, monthly_listeners, followers,
       coalesce(avg_popularity > 80, false) AS is_verified, avg_popularity,
       latest_release_year, latest_release_month
FROM credited_artist_ids
JOIN ratings USING (artist_name)
LEFT JOIN genres USING (artist_name)
LEFT JOIN latest_reports USING (artist_name)
