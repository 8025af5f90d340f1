WITH days AS (
    SELECT report_date, list(DISTINCT video_id) AS found, lag(report_date) OVER earlier AS previous_date,
           coalesce(lag(found) OVER earlier, []) AS previous,
           coalesce(flatten(list(found) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS known
    FROM video_snapshots GROUP BY report_date WINDOW earlier AS (ORDER BY report_date))
SELECT report_date, previous_date, len(found) AS video_count,
       len(found) - len(list_intersect(found, known)) AS new_videos,
       len(list_intersect(found, previous)) AS kept_videos,
       video_count - new_videos - kept_videos AS returned_videos,
       len(previous) - kept_videos AS dropped_videos
FROM days
