-- Chart streams per listener tier, ranked.
-- uses: artist_chart_rows
SELECT listener_tier, sum(streams)::BIGINT AS total_streams,
       row_number() OVER (ORDER BY sum(streams) DESC NULLS LAST, listener_tier) AS position
FROM artist_chart_rows
GROUP BY listener_tier
