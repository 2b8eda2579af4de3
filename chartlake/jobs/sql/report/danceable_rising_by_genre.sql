-- Rising tracks per genre, ranked.
-- uses: gold_rising_tracks
SELECT track_genre, count(*) AS high_danceability_rising,
       row_number() OVER (ORDER BY count(*) DESC, track_genre NULLS LAST) AS position
FROM gold_rising_tracks
GROUP BY track_genre
