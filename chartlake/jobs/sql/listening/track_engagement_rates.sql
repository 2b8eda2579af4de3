-- Events by type and the skip and completion rates per track and platform.
-- uses: unique_player_events
SELECT track_id, platform,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'stream') AS streams,
       count(*) FILTER (event_type = 'skip') AS skips,
       count(*) FILTER (event_type = 'add_to_playlist') AS playlist_adds,
       count(*) FILTER (event_type = 'share') AS shares,
       skips / nullif(streams + skips, 0) AS skip_rate,
       count(*) FILTER (event_type = 'stream' AND completed)
           / nullif(count(completed) FILTER (event_type = 'stream'), 0) AS completion_rate
FROM unique_player_events
GROUP BY track_id, platform
