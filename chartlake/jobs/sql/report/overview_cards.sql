-- The six headline measures.
-- uses: gold_artist_performance, gold_weekly_rankings, gold_rising_tracks, player_events
SELECT sum(total_streams)::BIGINT AS total_streams,
       (SELECT count(*) FROM gold_rising_tracks) AS rising_tracks_count,
       (SELECT count(*) FROM gold_weekly_rankings WHERE rank <= 10) AS top_10_tracks,
       avg(momentum_score) AS avg_momentum_score,
       ((sum((momentum_score * 10)::BIGINT) + 5 * count(*)) // (10 * count(*)))::VARCHAR
           AS avg_momentum_shown,
       (SELECT count(*) FROM player_events WHERE event_type = 'stream') AS live_streams_today,
       (SELECT count(*) FROM player_events WHERE event_type = 'stream' AND completed)
           AS live_stream_spike
FROM gold_artist_performance
