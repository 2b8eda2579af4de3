-- Chart rows with a typed date and their flags.
SELECT track_id, region,
       CASE WHEN regexp_full_match(week_date, '\d{4}-\d\d-\d\d') AND week_date >= '0001'
            THEN TRY_CAST(week_date AS DATE)
       END AS week_date,
       rank, streams, trend,
       rank <= 10 AS is_top10,
       trend IN ('MOVE_UP', 'NEW_ENTRY') AS is_rising
FROM chart_history
