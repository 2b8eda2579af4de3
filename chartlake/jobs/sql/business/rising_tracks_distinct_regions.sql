-- Danceable tracks of inactive artists that rose in three or more markets in the recent weeks.
-- uses: recent_entries, silver_artists
SELECT track_id, track_name, artist_name,
       count(DISTINCT region) AS distinct_regions,
       count(DISTINCT region) FILTER (rank <= 10) AS distinct_top10_regions,
       avg(rank) AS avg_rank,
       sum(streams)::BIGINT AS total_streams
FROM recent_entries JOIN silver_artists USING (artist_id) SEMI JOIN markets USING (region)
WHERE is_rising AND danceability >= 0.7 AND latest_release_date <= DATE '2024-07-01'
GROUP BY ALL
HAVING distinct_regions >= 3
