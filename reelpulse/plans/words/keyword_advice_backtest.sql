SELECT report.niche, report.report_date,
       count(video_id) FILTER (advised) AS advised_videos, count(video_id) FILTER (NOT advised) AS other_videos,
       median(views_per_day) FILTER (advised) AS advised_growth,
       median(views_per_day) FILTER (NOT advised) AS other_growth,
       avg(round(engagement_rate * 100)) FILTER (advised) / 100 AS advised_engagement,
       avg(round(engagement_rate * 100)) FILTER (NOT advised) / 100 AS other_engagement
FROM (SELECT niche, report_date,
             [document ->> ('$.trending_keywords[' || place || '].word') FOR place IN range(5)] AS advice
      FROM readable_documents WHERE is_current) AS report
LEFT JOIN (SELECT *, (published_ts AT TIME ZONE 'UTC')::DATE AS published_on
           FROM niche_videos
           JOIN (SELECT video_id, min(report_date) AS report_date FROM video_metrics GROUP BY video_id)
               USING (report_date, video_id)
           JOIN publish_times USING (published_at)
           LEFT JOIN (SELECT report_date, video_id, list(word) AS words FROM title_words GROUP BY ALL)
               USING (report_date, video_id)) AS upload
    ON upload.niche = report.niche AND published_on - report.report_date BETWEEN 1 AND 7,
LATERAL (SELECT coalesce(list_has_any(words, advice), false) AS advised)
GROUP BY ALL
