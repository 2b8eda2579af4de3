-- What each market's chart holds and lacks on the 52 Mondays up to the default run date.
-- uses: silver_chart_history
SELECT region, week_date,
       count(rank) AS row_count,
       count(DISTINCT rank) AS distinct_ranks,
       max(rank) AS max_rank,
       if(max(rank) < 1, 0, max(rank) - count(DISTINCT rank) FILTER (rank >= 1)) AS missing_ranks,
       count(rank) = 0 AS is_missing
FROM (SELECT region, DATE '2025-07-07' - 7 * unnest(range(52))::INTEGER AS week_date FROM markets)
LEFT JOIN silver_chart_history USING (region, week_date)
GROUP BY region, week_date
