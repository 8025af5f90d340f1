SELECT report_date, video_id, channel_id, views_per_day,
       count(*) OVER channel AS channel_videos, median(views_per_day) OVER channel AS channel_median,
       views_per_day / channel_median AS multiple
FROM video_metrics
WHERE channel_id IS NOT NULL AND views_per_day IS NOT NULL
WINDOW channel AS (PARTITION BY report_date, channel_id)
QUALIFY view_count >= 1000 AND channel_videos >= 5 AND channel_median > 0 AND views_per_day >= 5 * channel_median
