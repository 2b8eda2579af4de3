-- The key values that several rows hold. A null part makes the whole value null.
SELECT check_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'chart_slot', region || '|' || week_date || '|' || rank, to_json(t) FROM chart_history t
    UNION ALL
    SELECT 'chart_track', region || '|' || week_date || '|' || track_id, to_json(t)
    FROM chart_history t
    UNION ALL SELECT 'batch_event', event_id, to_json(t) FROM batch_events t
    UNION ALL SELECT 'live_event', event_id, to_json(t) FROM live_events t
    UNION ALL SELECT 'track', track_id, to_json(t) FROM tracks t
    UNION ALL SELECT 'artist', artist_id, to_json(t) FROM artists t
    UNION ALL SELECT 'artist_name', artist_name, to_json(t) FROM artists t
) AS keyed (check_name, key_value, whole_row)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
