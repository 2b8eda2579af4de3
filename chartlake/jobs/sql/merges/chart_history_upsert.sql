-- The chart history with the last update of each slot applied.
WITH winners AS (
    SELECT * EXCLUDE (update_id)
    FROM chart_updates
    WHERE regexp_full_match(week_date, '\d{4}-\d\d-\d\d') AND week_date >= '0001'
      AND TRY_CAST(week_date AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region, week_date, rank ORDER BY update_id DESC) = 1
)
SELECT *, 'kept' AS change FROM chart_history ANTI JOIN winners USING (region, week_date, rank)
UNION ALL
SELECT *, 'replaced' FROM winners SEMI JOIN chart_history USING (region, week_date, rank)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN chart_history USING (region, week_date, rank)
