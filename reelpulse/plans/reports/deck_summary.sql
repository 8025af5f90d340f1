SELECT niche, report_date, strftime(report_date, '%B %Y') AS month_label,
       left(coalesce(document ->> 'generated_at', ''), 10) AS date_collected,
       format('{:,}', coalesce((document ->> 'total_videos')::BIGINT, 0)) AS videos_text,
       format('{:,}', coalesce((document ->> '$.summary_stats.total_unique_channels')::BIGINT, 0)) AS channels_text,
       CASE WHEN mean < 1e3 THEN mean::VARCHAR WHEN mean < 1e6 THEN printf('%.0fK', mean / 1e3)
            ELSE printf('%.1fM', mean / 1e6) END AS avg_views_text,
       coalesce((document ->> '$.summary_stats.avg_engagement_rate')::DOUBLE, 0) || '%' AS engagement_text,
       IF(length(name) > 80, left(name, 80) || '…', name) AS top_title, top_channel, amount_text AS top_views_text,
       coalesce((document ->> '$.recency_segments.last_7_days')::BIGINT, 0) AS last_7_days,
       coalesce((document ->> '$.recency_segments.last_30_days')::BIGINT, 0) AS last_30_days,
       coalesce((document ->> '$.recency_segments.last_90_days')::BIGINT, 0) AS last_90_days
FROM (SELECT *, coalesce((document ->> '$.summary_stats.avg_views')::BIGINT, 0) AS mean
      FROM readable_documents WHERE is_current)
LEFT JOIN (SELECT document_id, name, coalesce(entry ->> 'channel_title', '') AS top_channel, amount_text
           FROM document_entries WHERE section = 'views' AND position = 1) USING (document_id)
