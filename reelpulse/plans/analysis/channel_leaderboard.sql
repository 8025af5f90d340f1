SELECT report_date,
       (row_number() OVER (PARTITION BY report_date ORDER BY sum(view_count) DESC, channel_title))::INT AS position,
       channel_title, sum(view_count)::BIGINT AS total_views, count(*) AS video_count,
       round_even(sum(round(engagement_rate * 100)) / count(*), 0) / 100 AS avg_engagement,
       first(subscriber_count ORDER BY view_count DESC, video_id) AS subscriber_count
FROM video_metrics
WHERE channel_title IS NOT NULL
GROUP BY report_date, channel_title
QUALIFY position <= 10
