-- Each artist's chart and live figures in three regions over the second quarter of 2025.
-- uses: silver_chart_history, silver_artists, unique_player_events
WITH activity AS (
    SELECT region, track_id, week_date AS day, true AS is_entry, streams, is_rising
    FROM silver_chart_history
    UNION ALL
    SELECT region, track_id, event_timestamp::DATE, false, NULL, NULL
    FROM unique_player_events
    WHERE event_type = 'stream'
), scored AS (
    SELECT region, artist_id, artist_name, latest_release_date,
           DATE '2025-04-01' AS period_start, DATE '2025-06-30' AS period_end,
           count(*) FILTER (is_entry) AS chart_entries,
           sum(streams)::BIGINT AS total_streams,
           (2000 * count(*) FILTER (is_rising) + chart_entries) // nullif(2 * chart_entries, 0) / 10
               AS momentum_score,
           count(*) FILTER (NOT is_entry) AS live_streams
    FROM activity JOIN tracks USING (track_id) JOIN silver_artists USING (artist_id)
    WHERE region IN ('Germany', 'France', 'Sweden') AND day BETWEEN period_start AND period_end
    GROUP BY region, artist_id, artist_name, latest_release_date
)
SELECT * EXCLUDE (latest_release_date),
       coalesce(momentum_score > 50, false) AS is_trending,
       coalesce(total_streams >= quantile_cont(total_streams, 0.75) OVER (PARTITION BY region),
                false) AS is_popular,
       coalesce(round((period_end - latest_release_date) / 30, 1) >= 12, false) AS is_inactive
FROM scored
