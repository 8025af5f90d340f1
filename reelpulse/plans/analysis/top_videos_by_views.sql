SELECT report_date, (row_number() OVER (PARTITION BY report_date ORDER BY view_count DESC, video_id))::INT AS position,
       video_id, title, channel_title, view_count, like_count, comment_count, engagement_rate, days_since_published,
       thumbnail_url
FROM video_metrics
QUALIFY position <= 10
