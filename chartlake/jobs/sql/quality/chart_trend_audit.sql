-- The chart rows whose trend label contradicts their rank of seven days earlier.
-- uses: silver_chart_history
WITH earlier AS (
    SELECT region, week_date + 7 AS week_date, track_id, min(rank) AS previous_rank
    FROM silver_chart_history
    GROUP BY ALL
)
SELECT region, week_date, track_id, rank, previous_rank, trend,
       CASE WHEN previous_rank IS NULL THEN 'NEW_ENTRY'
            WHEN rank < previous_rank THEN 'MOVE_UP'
            WHEN rank > previous_rank THEN 'MOVE_DOWN'
            ELSE 'SAME_POSITION'
       END AS expected_trend
FROM silver_chart_history
SEMI JOIN earlier AS any_entry USING (region, week_date)
LEFT JOIN earlier USING (region, week_date, track_id)
WHERE trend IS DISTINCT FROM expected_trend
