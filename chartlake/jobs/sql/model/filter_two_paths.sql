-- The current entries of established artists' rising tracks in genres that are big in Spain.
-- uses: gold_artist_performance, gold_genre_trends, gold_weekly_rankings, gold_rising_tracks
SELECT region, rank, track_id, track_genre, streams
FROM gold_weekly_rankings
WHERE track_genre IN (
        SELECT track_genre FROM gold_genre_trends WHERE region = 'Spain' AND total_streams > 1000000
    )
  AND track_id IN (
        SELECT track_id
        FROM gold_rising_tracks JOIN gold_artist_performance artist USING (artist_name)
        WHERE artist.listener_tier IN ('Mega', 'Major', 'Mid')
    )
