-- Each artist's different calendar weeks with any, rising and top-ten chart rows.
-- uses: artist_chart_rows
SELECT artist_id, artist_name,
       count(DISTINCT monday) AS chart_weeks,
       count(DISTINCT monday) FILTER (is_rising) AS rising_weeks,
       count(DISTINCT monday) FILTER (is_top10) AS top10_weeks,
       min(monday) AS first_week,
       max(monday) AS last_week
FROM (SELECT *, date_trunc('week', week_date)::DATE AS monday FROM artist_chart_rows)
WHERE monday IS NOT NULL
GROUP BY ALL
