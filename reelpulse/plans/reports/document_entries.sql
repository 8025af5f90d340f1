-- The entries of all six lists of the readable documents, with the texts that the reports show for them.
WITH sections (section, list, name_path, amount_path, rate_path) AS (
    VALUES ('views', 'top_videos_by_views', '$.title', '$.view_count', '$.engagement_rate'),
           ('engagement', 'top_videos_by_engagement', '$.title', '$.view_count', '$.engagement_rate'),
           ('keywords', 'trending_keywords', '$.word', '$.count', NULL),
           ('channels', 'channel_leaderboard', '$.channel_title', '$.total_views', '$.avg_engagement'),
           ('uploads', 'upload_trend', '$.label', '$.upload_count', NULL),
           ('advice', 'content_recommendations', '$', NULL, NULL))
SELECT document_id, niche, report_date, is_current, section, place::INT AS position, entry,
       coalesce(entry ->> name_path, '') AS name,
       coalesce((entry ->> amount_path)::BIGINT, 0) AS amount,
       coalesce((entry ->> rate_path)::DOUBLE, 0) AS rate,
       coalesce((entry ->> 'video_count')::BIGINT, 0) AS videos,
       trunc(coalesce((entry ->> 'days_since_published')::DOUBLE, 0))::BIGINT AS days,
       CASE WHEN amount < 1e3 THEN amount::VARCHAR WHEN amount < 1e6 THEN printf('%.0fK', amount / 1e3)
            ELSE printf('%.1fM', amount / 1e6) END AS amount_text,
       printf('%.1f%%', rate) AS rate_label,
       rate || '%' AS rate_text,
       CASE WHEN days >= 30 THEN days // 7 || 'w ago' WHEN days > 1 THEN days || 'd ago'
            WHEN days = 1 THEN 'yesterday' ELSE 'today' END AS age_label
FROM (SELECT * EXCLUDE entries, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
      FROM (SELECT * EXCLUDE document, json_extract(document -> list, '$[*]') AS entries
            FROM (SELECT *, unnest(json_keys(document)) AS list FROM readable_documents)))
JOIN sections USING (list)
