-- Per artist and chart date, the totals of the 28 days ending with it.
-- uses: artist_chart_rows
SELECT *, (2000 * rising_rows + chart_appearances) // (2 * chart_appearances) / 10 AS momentum_score
FROM (
    SELECT period.artist_id, period.week_date,
           count(*) AS chart_appearances,
           count(*) FILTER (is_rising) AS rising_rows,
           coalesce(sum(streams), 0)::BIGINT AS total_streams
    FROM (SELECT DISTINCT artist_id, week_date FROM artist_chart_rows) period
    JOIN artist_chart_rows entry
        ON entry.artist_id = period.artist_id
       AND entry.week_date BETWEEN period.week_date - 27 AND period.week_date
    GROUP BY ALL
)
