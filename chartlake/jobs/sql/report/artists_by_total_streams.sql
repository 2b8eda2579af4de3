-- Chart streams per artist name, ranked.
-- uses: artist_chart_rows
SELECT artist_name, sum(streams)::BIGINT AS total_streams,
       row_number() OVER (ORDER BY sum(streams) DESC NULLS LAST, artist_name) AS position
FROM artist_chart_rows
GROUP BY artist_name
