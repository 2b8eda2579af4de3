-- One chart row per region, track and valid date.
-- uses: silver_chart_history
SELECT region, week_date, track_id, rank, streams
FROM silver_chart_history
WHERE week_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, week_date, track_id ORDER BY rank, streams DESC NULLS LAST
) = 1
