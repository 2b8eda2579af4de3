-- Every day of the years that the live events span.
-- uses: player_events
SELECT calendar_date,
       year(calendar_date) AS year,
       quarter(calendar_date) AS quarter_no,
       'Qtr ' || quarter(calendar_date) AS quarter,
       month(calendar_date) AS month_no,
       monthname(calendar_date) AS month,
       day(calendar_date) AS day
FROM (
    SELECT unnest(generate_series(
               make_date(year(min(event_timestamp)), 1, 1),
               make_date(year(max(event_timestamp)), 12, 31),
               INTERVAL 1 DAY
           ))::DATE AS calendar_date
    FROM player_events
)
