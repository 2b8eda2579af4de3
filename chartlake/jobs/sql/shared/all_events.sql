-- The stored events and those of the accepted messages, with all repeats.
-- uses: player_events, live_ingest_stream
FROM player_events UNION ALL BY NAME FROM live_ingest_stream
