-- Each day's insights document without generated_at, which is the time of the run.
SELECT report_date, total_videos,
       struct_pack(last_7_days, last_30_days, last_90_days) AS recency_segments,
       struct_pack(avg_views, median_views, avg_engagement_rate, max_views, total_unique_channels) AS summary_stats,
       array(SELECT struct_pack(video_id, title, channel_title, view_count, like_count, comment_count,
                                engagement_rate, days_since_published, thumbnail_url)
             FROM top_videos_by_views WHERE report_date = day.report_date ORDER BY position) AS top_videos_by_views,
       array(SELECT struct_pack(video_id, title, channel_title, view_count, engagement_rate, days_since_published)
             FROM top_videos_by_engagement WHERE report_date = day.report_date ORDER BY position)
           AS top_videos_by_engagement,
       array(SELECT struct_pack(word, count)
             FROM trending_keywords WHERE report_date = day.report_date ORDER BY position) AS trending_keywords,
       array(SELECT struct_pack(channel_title, total_views, video_count, avg_engagement, subscriber_count)
             FROM channel_leaderboard WHERE report_date = day.report_date ORDER BY position) AS channel_leaderboard,
       array(SELECT struct_pack(label, upload_count)
             FROM upload_trend WHERE report_date = day.report_date ORDER BY weeks_ago) AS upload_trend,
       array(SELECT message
             FROM content_recommendations WHERE report_date = day.report_date ORDER BY position)
           AS content_recommendations
FROM summary_stats AS day
