-- The eight measures per listener tier, each tier selecting the rows of the related tables.
-- uses: gold_artist_performance, gold_rising_tracks, gold_weekly_rankings, player_events
WITH rising AS (
    SELECT DISTINCT artist.listener_tier AS tier, track_id, danceability
    FROM gold_rising_tracks JOIN gold_artist_performance artist USING (artist_name)
), rankings AS (
    SELECT tier, track_id, rank FROM gold_weekly_rankings JOIN rising USING (track_id)
), streams AS (
    SELECT tier, completed
    FROM player_events JOIN (SELECT DISTINCT tier, track_id FROM rankings) USING (track_id)
    WHERE event_type = 'stream'
), tiers AS (
    SELECT listener_tier,
           sum(total_streams)::BIGINT AS total_streams,
           avg(momentum_score) AS avg_momentum_score,
           count(*) FILTER (months_since_release >= 12) AS inactive_artists
    FROM gold_artist_performance
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM rising WHERE tier = listener_tier) AS rising_tracks_count,
       (SELECT count(*) FROM rising WHERE tier = listener_tier AND danceability >= 0.7)
           AS high_danceability_rising,
       (SELECT count(*) FROM rankings WHERE tier = listener_tier AND rank <= 10) AS top_10_tracks,
       (SELECT count(*) FROM streams WHERE tier = listener_tier) AS live_streams_today,
       (SELECT count(*) FROM streams WHERE tier = listener_tier AND completed) AS live_stream_spike
FROM tiers
