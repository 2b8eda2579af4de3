-- Each credited name's charting tracks and their streams, as lead and as guest.
-- uses: artist_credits
SELECT artist_name,
       count(*) FILTER (is_lead) AS lead_tracks,
       count(*) FILTER (NOT is_lead) AS guest_tracks,
       coalesce(sum(total) FILTER (is_lead), 0)::BIGINT AS lead_streams,
       coalesce(sum(total) FILTER (NOT is_lead), 0)::BIGINT AS guest_streams
FROM (SELECT track_id, artist_name, min(credit_no) = 1 AS is_lead FROM artist_credits GROUP BY ALL)
JOIN (SELECT track_id, sum(streams) AS total FROM chart_history GROUP BY ALL) USING (track_id)
WHERE artist_name <> ''
GROUP BY ALL
