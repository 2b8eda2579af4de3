-- Each market's ten most streamed tracks of the last 24 clock hours.
-- uses: unique_player_events
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, track_id) AS position,
       track_id, count(*) AS stream_count, period_start
FROM (
    SELECT *, date_trunc('hour', max(event_timestamp) OVER ()) - INTERVAL 23 HOURS AS period_start
    FROM unique_player_events
) SEMI JOIN markets USING (region)
WHERE event_type = 'stream' AND event_timestamp >= period_start
GROUP BY region, track_id, period_start
QUALIFY position <= 10
