-- The chart rows of known tracks on the four latest valid dates.
-- uses: silver_chart_history
SELECT *
FROM silver_chart_history JOIN tracks USING (track_id)
WHERE week_date IN (
    SELECT DISTINCT week_date FROM silver_chart_history ORDER BY week_date DESC NULLS LAST LIMIT 4
)
