SELECT video_id, report_date, lag(title) OVER days AS old_title, title AS new_title,
       lag(pace) OVER days AS pace_before, lead(pace) OVER days AS pace_after
FROM (SELECT *, (view_count - lag(view_count) OVER steps) / (report_date - lag(report_date) OVER steps) AS pace
      FROM (SELECT DISTINCT * FROM video_snapshots WHERE title <> '')
      WINDOW steps AS (PARTITION BY video_id ORDER BY report_date))
WINDOW days AS (PARTITION BY video_id ORDER BY report_date)
QUALIFY old_title <> new_title
