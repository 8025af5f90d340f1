SELECT report_date, (row_number() OVER (PARTITION BY report_date ORDER BY turn))::INT AS position, rule, message
FROM (SELECT report_date, 1 AS turn, 'tutorial_lift' AS rule, message FROM tutorial_lift
      UNION ALL
      SELECT report_date, 2, 'top_words',
             'Top title keywords: ' || string_agg(word, ', ' ORDER BY position) || ' — use these in your titles'
      FROM trending_keywords WHERE position <= 5 GROUP BY report_date
      UNION ALL
      SELECT report_date, 3, 'top_channel',
             format('Most-viewed channel: {} ({:,} views on top video) — analyze their format',
                    coalesce(channel_title, ''), view_count)
      FROM top_videos_by_views WHERE position = 1
      UNION ALL
      SELECT report_date, 4, 'recent_average',
             format('Videos from last 30 days average {:,} views — publishing frequently keeps you relevant',
                    (sum(view_count) // count(*))::BIGINT)
      FROM video_metrics WHERE days_since_published <= 30 GROUP BY report_date
      UNION ALL
      SELECT report_date, 5, 'engagement_outlier', message FROM engagement_outlier)
