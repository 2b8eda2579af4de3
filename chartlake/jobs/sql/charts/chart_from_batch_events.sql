-- Each market's weekly top 50 by play counts, each event once.
-- uses: silver_streaming_events
SELECT region, week_date,
       row_number() OVER (PARTITION BY region, week_date ORDER BY streams DESC, track_id) AS rank,
       track_id, streams
FROM (
    SELECT region, date_trunc('week', event_date)::DATE AS week_date, track_id,
           sum(stream_count)::BIGINT AS streams
    FROM (SELECT DISTINCT ON (event_id) * FROM silver_streaming_events)
    SEMI JOIN markets USING (region)
    WHERE event_date IS NOT NULL AND stream_count IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 50
