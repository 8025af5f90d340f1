WITH entries AS (
    SELECT report_date, 'views' AS section, position, video_id AS item_key, coalesce(title, '') AS name,
           view_count AS amount, NULL AS rate, NULL AS videos
    FROM top_videos_by_views
    UNION ALL SELECT report_date, 'engagement', position, video_id, coalesce(title, ''), NULL, engagement_rate, NULL
    FROM top_videos_by_engagement
    UNION ALL SELECT report_date, 'keywords', position, word, word, count, NULL, NULL FROM trending_keywords
    UNION ALL SELECT report_date, 'channels', position, channel_title, channel_title, total_views, NULL, video_count
    FROM channel_leaderboard
    UNION ALL SELECT report_date, 'uploads', (row_number() OVER (PARTITION BY report_date ORDER BY weeks_ago))::INT,
                     label, label, upload_count, NULL, NULL
    FROM upload_trend),
layouts (profile, section, shown, width) AS (
    VALUES ('chart', 'views', 10, 45), ('chart', 'engagement', 10, 45), ('chart', 'keywords', 15, NULL),
           ('chart', 'channels', 10, 30), ('chart', 'uploads', NULL, NULL),
           ('table', 'views', 8, 40), ('table', 'engagement', 8, 40), ('table', 'channels', 8, 35),
           ('digest', 'views', 5, NULL), ('digest', 'engagement', 5, NULL), ('digest', 'keywords', 12, NULL),
           ('digest', 'channels', 5, NULL),
           ('briefing', 'views', 10, NULL), ('briefing', 'engagement', 10, NULL), ('briefing', 'keywords', 10, NULL))
SELECT report_date, profile, section, position, item_key,
       CASE WHEN length(name) > width AND profile = 'chart'
                THEN regexp_replace(left(name, width), '[\t-\r\x{85}\p{Z}]+$', '') || '…'
            WHEN length(name) > width THEN left(name, width) || '…' ELSE name END AS label,
       coalesce(rate, amount) AS value,
       CASE WHEN section = 'engagement' THEN IF(profile = 'chart', printf('%.1f%%', rate), rate || '%')
            WHEN section IN ('keywords', 'uploads') THEN amount::VARCHAR
            WHEN profile = 'briefing' THEN format('{:,}', amount)
            WHEN amount < 1e3 THEN amount::VARCHAR
            WHEN amount < 1e6 THEN printf('%.0fK', amount / 1e3)
            ELSE printf('%.1fM', amount / 1e6) END
           || IF(profile = 'chart' AND section = 'channels', format(' ({} videos)', videos), '') AS value_text
FROM entries JOIN layouts USING (section)
WHERE position <= coalesce(shown, position)
