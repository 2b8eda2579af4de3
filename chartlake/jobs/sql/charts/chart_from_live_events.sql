-- Each market's 50 most streamed tracks per week, labelled by their rank of the week before.
-- uses: unique_player_events
WITH weekly AS (
    SELECT track_id, region, date_trunc('week', event_timestamp)::DATE AS monday,
           count(*) AS streams
    FROM unique_player_events JOIN markets USING (region)
    WHERE event_type = 'stream'
    GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY region, monday ORDER BY streams DESC, track_id) AS rank
    FROM weekly
    QUALIFY rank <= 50
)
SELECT this.track_id, this.region, strftime(this.monday, '%Y-%m-%d') AS week_date,
       this.rank, this.streams,
       CASE WHEN earlier.rank IS NULL THEN 'NEW_ENTRY'
            WHEN this.rank < earlier.rank THEN 'MOVE_UP'
            WHEN this.rank > earlier.rank THEN 'MOVE_DOWN'
            ELSE 'SAME_POSITION'
       END AS trend
FROM ranked this
LEFT JOIN ranked earlier
  ON earlier.track_id = this.track_id
 AND earlier.region = this.region
 AND earlier.monday = this.monday - 7
