-- Danceable tracks of inactive artists with at least three rising chart rows.
-- uses: silver_chart_history, silver_tracks, silver_artists
SELECT track_id, track_name, primary_artist, artist_name, track_genre,
       danceability, energy, valence, mood, listener_tier, months_since_release,
       count(*) AS regions_charting,
       avg(rank) AS avg_rank,
       sum(streams)::BIGINT AS total_streams,
       count(*) FILTER (is_top10) AS top10_regions
FROM silver_chart_history
JOIN silver_tracks USING (track_id)
JOIN silver_artists USING (artist_id)
WHERE is_rising AND danceability >= 0.7 AND months_since_release >= 12
GROUP BY ALL
HAVING count(*) >= 3
