-- One stored live event per id.
-- uses: player_events
SELECT DISTINCT ON (event_id) * FROM player_events
