SELECT report_date, count(*) AS total_videos,
       (sum(view_count) // count(*))::BIGINT AS avg_views,
       trunc(median(view_count))::BIGINT AS median_views,
       round_even(sum(round(engagement_rate * 100)) / count(*), 0) / 100 AS avg_engagement_rate,
       max(view_count) AS max_views,
       count(DISTINCT channel_title) AS total_unique_channels,
       count(*) FILTER (days_since_published <= 7) AS last_7_days,
       count(*) FILTER (days_since_published <= 30) AS last_30_days,
       count(*) FILTER (days_since_published <= 90) AS last_90_days
FROM video_metrics
GROUP BY report_date
