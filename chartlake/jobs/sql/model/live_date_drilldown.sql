-- The live figures per year, quarter, month and day.
-- uses: player_events
SELECT level,
       date_trunc(level, event_timestamp)::DATE AS period_start,
       CASE level WHEN 'year' THEN year(event_timestamp)::VARCHAR
                  WHEN 'quarter' THEN 'Qtr ' || quarter(event_timestamp)
                  WHEN 'month' THEN monthname(event_timestamp)
                  ELSE day(event_timestamp)::VARCHAR
       END AS label,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'stream') AS live_streams,
       count(*) FILTER (event_type = 'stream' AND completed) AS completed_streams,
       coalesce(sum(stream_duration_sec), 0)::BIGINT AS duration_sec
FROM (SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS level FROM player_events)
GROUP BY ALL
