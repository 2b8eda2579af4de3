-- The live events of currently charting tracks, with genre and ranks.
-- uses: player_events, gold_weekly_rankings
SELECT event_id, track_id, region, event_type, event_timestamp, track_genre, best_rank, region_rank
FROM player_events
JOIN (
    SELECT track_id, track_genre, min(rank) AS best_rank FROM gold_weekly_rankings GROUP BY ALL
) USING (track_id)
LEFT JOIN (
    SELECT track_id, region, min(rank) AS region_rank FROM gold_weekly_rankings GROUP BY ALL
) USING (track_id, region)
