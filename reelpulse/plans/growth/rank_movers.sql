WITH counted AS (
    SELECT report_date, video_id, rank_by_views
    FROM video_ranks SEMI JOIN (SELECT * FROM video_snapshots
        WHERE view_count IS NOT NULL) USING (report_date, video_id))
SELECT report_date, direction,
       (row_number() OVER (PARTITION BY report_date, direction ORDER BY abs(places) DESC, current_rank, video_id))::INT
           AS position,
       video_id, previous_rank, current_rank, places
FROM (SELECT today.report_date, today.video_id, earlier.rank_by_views AS previous_rank,
             today.rank_by_views AS current_rank, previous_rank - current_rank AS places,
             IF(places > 0, 'up', 'down') AS direction
      FROM counted AS today
      JOIN run_calendar USING (report_date)
      JOIN counted AS earlier ON earlier.video_id = today.video_id AND earlier.report_date = previous_date)
WHERE places <> 0
QUALIFY position <= 10
