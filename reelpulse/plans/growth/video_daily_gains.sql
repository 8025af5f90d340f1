SELECT report_date, video_id, lag(report_date) OVER days AS previous_date,
       view_count - lag(view_count) OVER days AS views_gained,
       like_count - lag(like_count) OVER days AS likes_gained,
       comment_count - lag(comment_count) OVER days AS comments_gained,
       views_gained / (report_date - previous_date) AS daily_views
FROM (SELECT DISTINCT * FROM video_snapshots WHERE view_count IS NOT NULL)
WINDOW days AS (PARTITION BY video_id ORDER BY report_date)
QUALIFY previous_date IS NOT NULL
