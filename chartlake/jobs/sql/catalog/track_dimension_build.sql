-- One row per catalog track, with its lead artist and that artist's id.
-- uses: artist_credits, catalog_dedup, credited_artist_ids
SELECT track_id, track_name, artist_name AS primary_artist, artist_id, album_name, track_genre,
       popularity, duration_ms, explicit, danceability, energy, valence, tempo,
       acousticness, instrumentalness, liveness, speechiness
FROM catalog_dedup
LEFT JOIN (SELECT * FROM artist_credits WHERE credit_no = 1) USING (track_id)
LEFT JOIN credited_artist_ids USING (artist_name)
