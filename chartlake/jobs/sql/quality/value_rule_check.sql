-- The missing and bad values of each checked column.
SELECT source_table, column_name, row_count,
       row_count - present AS missing_values,
       present - good AS bad_values
FROM (
    SELECT 'artists', unnest(['monthly_listeners', 'latest_release_year', 'latest_release_month']),
           count(*),
           unnest([count(monthly_listeners), count(latest_release_year),
                   count(latest_release_month)]),
           unnest([count(*) FILTER (monthly_listeners >= 10000),
                   count(*) FILTER (latest_release_year BETWEEN 1000 AND 9999),
                   count(*) FILTER (latest_release_month BETWEEN 1 AND 12)])
    FROM artists
    UNION ALL
    SELECT 'tracks',
           unnest(['popularity', 'duration_ms', 'tempo', 'danceability', 'energy', 'valence',
                   'acousticness', 'instrumentalness', 'liveness', 'speechiness']),
           count(*),
           unnest([count(popularity), count(duration_ms), count(tempo), count(danceability),
                   count(energy), count(valence), count(acousticness), count(instrumentalness),
                   count(liveness), count(speechiness)]),
           unnest([count(*) FILTER (popularity BETWEEN 0 AND 100),
                   count(*) FILTER (duration_ms > 0),
                   count(*) FILTER (tempo > 0),
                   count(*) FILTER (danceability BETWEEN 0 AND 1),
                   count(*) FILTER (energy BETWEEN 0 AND 1),
                   count(*) FILTER (valence BETWEEN 0 AND 1),
                   count(*) FILTER (acousticness BETWEEN 0 AND 1),
                   count(*) FILTER (instrumentalness BETWEEN 0 AND 1),
                   count(*) FILTER (liveness BETWEEN 0 AND 1),
                   count(*) FILTER (speechiness BETWEEN 0 AND 1)])
    FROM tracks
    UNION ALL
    SELECT 'chart_history', unnest(['week_date', 'rank', 'streams', 'trend']), count(*),
           unnest([count(week_date), count(rank), count(streams), count(trend)]),
           unnest([count(*) FILTER (regexp_full_match(week_date, '\d{4}-\d\d-\d\d')
                                    AND isodow(TRY_CAST(week_date AS DATE)) = 1),
                   count(*) FILTER (rank >= 1),
                   count(*) FILTER (streams > 0),
                   count(*) FILTER (
                       trend IN ('MOVE_UP', 'MOVE_DOWN', 'SAME_POSITION', 'NEW_ENTRY'))])
    FROM chart_history
    UNION ALL
    SELECT 'batch_events', unnest(['timestamp', 'stream_count', 'source']), count(*),
           unnest([count("timestamp"), count(stream_count), count(source)]),
           unnest([count(*) FILTER (
                       strftime(TRY_CAST("timestamp" AS TIMESTAMP), '%Y-%m-%d %X') = "timestamp"),
                   count(*) FILTER (stream_count > 0),
                   count(*) FILTER (source IN ('mobile', 'desktop', 'smart_speaker'))])
    FROM batch_events
    UNION ALL
    SELECT 'live_events', unnest(['event_type', 'platform', 'stream_duration_sec']), count(*),
           unnest([count(event_type), count(platform), count(stream_duration_sec)]),
           unnest([count(*) FILTER (event_type IN ('stream', 'skip', 'add_to_playlist', 'share')),
                   count(*) FILTER (platform IN ('mobile', 'desktop', 'tablet')),
                   count(*) FILTER (stream_duration_sec >= 0)])
    FROM live_events
) AS checked (source_table, column_name, row_count, present, good)
