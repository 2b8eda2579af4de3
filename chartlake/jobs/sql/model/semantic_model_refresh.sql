-- How the two sides of each of the model's relationships match.
-- uses: gold_artist_performance, gold_genre_trends, gold_weekly_rankings, gold_rising_tracks
-- uses: player_events, calendar_dimension
WITH pointing (name, key) AS (
    SELECT 'rankings_to_rising', track_id FROM gold_weekly_rankings
    UNION ALL SELECT 'rising_to_artists', artist_name FROM gold_rising_tracks
    UNION ALL SELECT 'rankings_to_genre_trends', track_genre FROM gold_weekly_rankings
    UNION ALL SELECT 'live_to_calendar', event_timestamp::DATE::VARCHAR FROM player_events
    UNION ALL SELECT 'live_to_rankings', track_id FROM player_events
), pointed_to (name, key) AS (
    SELECT 'rankings_to_rising', track_id FROM gold_rising_tracks
    UNION ALL SELECT 'rising_to_artists', artist_name FROM gold_artist_performance
    UNION ALL SELECT 'rankings_to_genre_trends', track_genre FROM gold_genre_trends
    UNION ALL SELECT 'live_to_calendar', calendar_date::VARCHAR FROM calendar_dimension
    UNION ALL SELECT 'live_to_rankings', track_id FROM gold_weekly_rankings
), matching AS (
    SELECT * FROM pointing SEMI JOIN pointed_to USING (name, key)
)
SELECT relationship,
       (SELECT count(*) FROM pointing WHERE name = relationship) AS from_rows,
       (SELECT count(*) FROM matching WHERE name = relationship) AS matched_rows,
       (SELECT count(*) FROM pointed_to WHERE name = relationship) AS to_rows,
       (SELECT count(DISTINCT key) FROM pointed_to WHERE name = relationship) AS to_keys
FROM (
    VALUES ('rankings_to_rising'), ('rising_to_artists'), ('rankings_to_genre_trends'),
           ('live_to_calendar'), ('live_to_rankings')
) AS relationships (relationship)
