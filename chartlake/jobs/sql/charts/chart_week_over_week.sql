-- Each entry beside the same track's entry of seven days earlier.
-- uses: best_weekly_entries
SELECT entry.*, earlier.rank AS previous_rank, earlier.streams AS previous_streams,
       earlier.rank - entry.rank AS rank_gain, entry.streams - earlier.streams AS streams_change
FROM best_weekly_entries entry
LEFT JOIN best_weekly_entries earlier
    ON earlier.region = entry.region
   AND earlier.track_id = entry.track_id
   AND earlier.week_date = entry.week_date - 7
