SELECT report_date, video_id,
       CASE WHEN view_count < 1e3 THEN view_count::VARCHAR WHEN view_count < 1e6 THEN printf('%.0fK', view_count / 1e3)
            ELSE printf('%.1fM', view_count / 1e6) END AS views_text,
       printf('%.1f%%', engagement_rate) AS rate_label,
       engagement_rate || '%' AS rate_text,
       IF(length(title) > 40, left(title, 40) || '…', coalesce(title, '')) AS table_title,
       IF(length(title) > 45, regexp_replace(left(title, 45), '[\t-\r\x{85}\p{Z}]+$', '') || '…', coalesce(title, ''))
           AS chart_title,
       CASE WHEN days >= 30 THEN days // 7 || 'w ago' WHEN days > 1 THEN days || 'd ago'
            WHEN days = 1 THEN 'yesterday' ELSE 'today' END AS age_label,
       'https://video.example/watch?v=' || video_id AS watch_url
FROM (SELECT *, trunc(days_since_published)::BIGINT AS days FROM video_metrics)
