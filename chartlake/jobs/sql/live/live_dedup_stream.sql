-- Each live event once.
-- uses: unique_player_events
SELECT * FROM unique_player_events
