-- One row per artist or rising track and property, with the value in the column of its type.
-- uses: gold_artist_performance, gold_rising_tracks
WITH artist AS (
    SELECT 'gold_artist_performance' AS entity_type, artist_id AS entity_id, *
    FROM gold_artist_performance
), track AS (
    SELECT 'gold_rising_tracks' AS entity_type, track_id AS entity_id, * FROM gold_rising_tracks
)
SELECT entity_type, entity_id, property, value_type, string_value, bigint_value, double_value
FROM (
    SELECT *, 'String' AS value_type
    FROM artist UNPIVOT INCLUDE NULLS (string_value FOR property IN (
        artist_id, artist_name, primary_genre, listener_tier))
    UNION ALL BY NAME
    SELECT *, 'BigInt' AS value_type
    FROM artist UNPIVOT INCLUDE NULLS (bigint_value FOR property IN (
        total_streams, chart_appearances, weeks_rising, weeks_top10))
    UNION ALL BY NAME
    SELECT *, 'Double' AS value_type
    FROM artist UNPIVOT INCLUDE NULLS (double_value FOR property IN (
        months_since_release, avg_chart_rank, momentum_score))
    UNION ALL BY NAME
    SELECT *, 'String' AS value_type
    FROM track UNPIVOT INCLUDE NULLS (string_value FOR property IN (
        track_id, track_name, primary_artist, artist_name, track_genre, mood, listener_tier))
    UNION ALL BY NAME
    SELECT *, 'BigInt' AS value_type
    FROM track UNPIVOT INCLUDE NULLS (bigint_value FOR property IN (
        regions_charting, total_streams, top10_regions))
    UNION ALL BY NAME
    SELECT *, 'Double' AS value_type
    FROM track UNPIVOT INCLUDE NULLS (double_value FOR property IN (
        danceability, energy, valence, months_since_release, avg_rank))
)
