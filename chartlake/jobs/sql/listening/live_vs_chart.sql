-- Each current entry with the live events of its track and region.
-- uses: gold_weekly_rankings, player_events
SELECT region, rank, track_id, streams,
       coalesce(plays, 0) AS stream_count,
       coalesce(events, 0) AS total_events,
       last_event,
       rank() OVER (PARTITION BY region ORDER BY coalesce(plays, 0) DESC) AS live_rank
FROM gold_weekly_rankings
LEFT JOIN (
    SELECT track_id, region, count(*) FILTER (event_type = 'stream') AS plays, count(*) AS events,
           max(event_timestamp) AS last_event
    FROM player_events
    GROUP BY ALL
) USING (track_id, region)
