-- The events of known tracks whose track or artist name is not the catalog's.
SELECT track_id, sent.track_name, sent.artist_name, count(*) AS events,
       tracks.track_name AS catalog_track_name, primary_artist AS catalog_artist_name
FROM live_events sent JOIN tracks USING (track_id)
WHERE sent.track_name IS DISTINCT FROM tracks.track_name
   OR sent.artist_name IS DISTINCT FROM primary_artist
GROUP BY ALL
