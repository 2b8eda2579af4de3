-- Each artist per region whose current chart holds one of their rising tracks.
-- uses: gold_artist_performance, gold_weekly_rankings, gold_rising_tracks
SELECT region, artist_id, artist.artist_name,
       count(DISTINCT track_id) AS rising_tracks, artist.total_streams
FROM gold_weekly_rankings
JOIN gold_rising_tracks USING (track_id)
JOIN tracks USING (track_id)
JOIN gold_artist_performance artist USING (artist_id)
GROUP BY ALL
