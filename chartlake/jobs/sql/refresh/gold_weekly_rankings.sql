-- The latest week's entries with their track's details.
-- uses: silver_chart_history, silver_tracks
SELECT region, rank, track_id, track_name, primary_artist, track_genre, streams, trend,
       is_top10, is_rising, danceability, energy, valence, mood, energy_level
FROM silver_chart_history JOIN silver_tracks USING (track_id)
WHERE week_date = (SELECT max(week_date) FROM silver_chart_history)
