SELECT document_id, niche, report_date,
       CASE WHEN body IS NULL THEN 'missing' WHEN document IS NULL THEN 'malformed'
            WHEN absent = [] THEN 'ok' ELSE 'incomplete' END AS verdict,
       IF(document IS NULL, NULL, absent) AS missing_fields,
       (document ->> 'total_videos')::BIGINT AS total_videos,
       (document ->> '$.summary_stats.avg_views')::BIGINT AS avg_views,
       (document ->> '$.summary_stats.median_views')::BIGINT AS median_views,
       (document ->> '$.summary_stats.avg_engagement_rate')::DOUBLE AS avg_engagement_rate,
       (document ->> '$.summary_stats.max_views')::BIGINT AS max_views,
       (document ->> '$.summary_stats.total_unique_channels')::BIGINT AS total_unique_channels,
       IF(document IS NULL, NULL, coalesce(entries, 0))::INT AS entry_count
FROM (SELECT DISTINCT stored.*, document,
             list_filter(['channel_leaderboard', 'content_recommendations', 'generated_at', 'recency_segments',
                          'summary_stats', 'top_videos_by_engagement', 'top_videos_by_views', 'total_videos',
                          'trending_keywords', 'upload_trend'], lambda field: (document ->> field) IS NULL) AS absent
      FROM insight_documents AS stored LEFT JOIN readable_documents USING (document_id))
LEFT JOIN (SELECT document_id, count(*) AS entries FROM document_entries GROUP BY ALL) USING (document_id)
