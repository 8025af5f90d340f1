SELECT report_date,
       (row_number() OVER (PARTITION BY report_date ORDER BY engagement_rate DESC, view_count DESC, video_id))::INT
           AS position,
       video_id, title, channel_title, view_count, engagement_rate, days_since_published
FROM video_metrics
WHERE view_count >= 1000
QUALIFY position <= 10
