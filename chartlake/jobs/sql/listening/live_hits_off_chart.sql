-- Each market's ten most streamed tracks of the past week that its latest chart lacks.
-- uses: unique_player_events, silver_chart_history
WITH played AS (
    SELECT region, track_id, count(*) AS live_streams
    FROM unique_player_events SEMI JOIN markets USING (region)
    WHERE event_type = 'stream' AND event_timestamp::DATE BETWEEN '2025-07-01' AND '2025-07-07'
    GROUP BY ALL
), charting AS (
    FROM silver_chart_history WHERE week_date = (SELECT max(week_date) FROM silver_chart_history)
)
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY live_streams DESC, track_id) AS position,
       track_id, track_name, live_streams
FROM played ANTI JOIN charting USING (region, track_id) LEFT JOIN tracks USING (track_id)
QUALIFY position <= 10
