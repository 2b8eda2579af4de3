-- The rows and nulls of every column of the four bronze tables.
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'bronze_artists' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM artists
    UNION ALL BY NAME
    SELECT 'bronze_tracks' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM tracks
    UNION ALL BY NAME
    SELECT 'bronze_chart_history' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM chart_history
    UNION ALL BY NAME
    SELECT 'bronze_streaming_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM batch_events
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
