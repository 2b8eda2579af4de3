-- The type, rows and nulls of each column of the published tables.
-- uses: all_events, live_path_end_to_end as streaming_summary
-- uses: ontology_entity_load as ontology_properties, ontology_edge_load as ontology_edges
WITH streaming_events AS (
    SELECT * EXCLUDE (message_id) FROM all_events
), rejected_messages AS (
    SELECT message_id, payload FROM live_messages ANTI JOIN live_ingest_stream USING (message_id)
)
SELECT table_name, column_name,
       CASE found.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(found.kind)
       END AS data_type,
       found.size AS row_count,
       found.size - found.present AS null_count
FROM (
    SELECT 'gold_artist_performance' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM gold_artist_performance)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_genre_trends' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM gold_genre_trends)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_weekly_rankings' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM gold_weekly_rankings)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_rising_tracks' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM gold_rising_tracks)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'streaming_events' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM streaming_events)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rejected_messages' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM rejected_messages)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'streaming_summary' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM streaming_summary)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ontology_properties' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM ontology_properties)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ontology_edges' AS table_name, *
    FROM (SELECT struct_pack(kind := typeof(min(COLUMNS(*))), size := count(*),
                             present := count(COLUMNS(*))) FROM ontology_edges)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
)
