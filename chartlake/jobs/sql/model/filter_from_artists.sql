-- The live events of big artists' rising tracks that are on a current chart.
-- uses: player_events, gold_rising_tracks, gold_weekly_rankings
SELECT event_id, track_id, region, event_type, event_timestamp
FROM player_events
WHERE track_id IN (SELECT track_id FROM gold_weekly_rankings)
  AND track_id IN (SELECT track_id FROM gold_rising_tracks WHERE listener_tier IN ('Mega', 'Major'))
