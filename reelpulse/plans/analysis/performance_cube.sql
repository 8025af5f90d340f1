SELECT report_date, grouping(search_keyword, recency, is_tutorial)::INT AS level, search_keyword, recency, is_tutorial,
       count(*) AS video_count, count(DISTINCT channel_title) AS channel_count, sum(view_count)::BIGINT AS total_views,
       avg(round(engagement_rate * 100)) / 100 AS mean_engagement
FROM (SELECT *, CASE WHEN days_since_published <= 7 THEN 'week' WHEN days_since_published <= 30 THEN 'month'
                     WHEN days_since_published <= 90 THEN 'quarter' ELSE 'older' END AS recency
      FROM video_metrics)
GROUP BY report_date, CUBE (search_keyword, recency, is_tutorial)
