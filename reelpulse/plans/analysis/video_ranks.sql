SELECT report_date, video_id, view_count, engagement_rate, views_per_day,
       rank() OVER (PARTITION BY report_date ORDER BY view_count DESC) AS rank_by_views,
       rank() OVER (PARTITION BY report_date ORDER BY engagement_rate DESC) AS rank_by_engagement,
       IF(views_per_day IS NULL, NULL, rank() OVER (PARTITION BY report_date ORDER BY views_per_day DESC NULLS LAST))
           AS rank_by_growth
FROM video_metrics
