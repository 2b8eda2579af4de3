-- The stored tracks with the export merged in.
-- uses: catalog_dedup, artist_credits
WITH incoming AS (
    SELECT track_id, track_name, lead.artist_name AS primary_artist,
           (SELECT min(artist_id) FROM artists a WHERE a.artist_name = lead.artist_name)
               AS artist_id,
           album_name, track_genre, popularity, duration_ms, explicit, danceability, energy,
           valence, tempo, acousticness, instrumentalness, liveness, speechiness
    FROM catalog_dedup
    LEFT JOIN (SELECT * FROM artist_credits WHERE credit_no = 1) AS lead USING (track_id)
), differing AS (
    SELECT * FROM incoming EXCEPT SELECT * FROM tracks
)
SELECT *, if(track_id IN (SELECT track_id FROM tracks), 'updated', 'inserted') AS change
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM tracks ANTI JOIN differing USING (track_id)
