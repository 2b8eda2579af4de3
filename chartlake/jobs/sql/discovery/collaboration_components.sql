-- Each name's circle, found by handing the lowest name along the links until nothing changes.
-- uses: export_credits
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.artist_name, b.artist_name AS partner
    FROM export_credits a JOIN export_credits b USING (row_no)
    WHERE a.artist_name <> '' AND b.artist_name <> ''
), labels (artist_name, circle) USING KEY (artist_name) AS (
    SELECT DISTINCT artist_name, artist_name FROM links
    UNION ALL
    SELECT held.artist_name, min(offered.circle)
    FROM labels offered
    JOIN links ON links.artist_name = offered.artist_name
    JOIN recurring.labels held ON held.artist_name = links.partner
    WHERE offered.circle < held.circle
    GROUP BY held.artist_name
)
SELECT artist_name, circle, count(*) OVER (PARTITION BY circle) AS circle_size, collaborators
FROM labels
JOIN (SELECT artist_name, count(*) - 1 AS collaborators FROM links GROUP BY ALL) USING (artist_name)
