SELECT niche, report_date, section, position, name AS headline,
       CASE section
           WHEN 'views' THEN format('{} · {} views · {}', channel, amount_text, age_label)
           WHEN 'engagement'
               THEN format('{} · {} engagement · {} views · {}', channel, rate_text, amount_text, age_label)
           WHEN 'channels' THEN format('{} · {} videos · {}', amount_text, videos, rate_label) END AS detail,
       IF(section IN ('views', 'engagement'), concat('https://video.example/watch?v=', entry ->> 'video_id'), NULL)
           AS link
FROM (SELECT *, coalesce(entry ->> 'channel_title', '') AS channel FROM document_entries)
SEMI JOIN latest_dated_report USING (document_id)
WHERE position <= CASE section WHEN 'advice' THEN position WHEN 'keywords' THEN 12 WHEN 'uploads' THEN 0 ELSE 5 END
UNION ALL
SELECT niche, report_date, 'news', position, headline, body, NULL
FROM latest_dated_report
JOIN (SELECT document_id, last(briefing_id ORDER BY written_at, briefing_id) AS briefing_id
      FROM briefings GROUP BY document_id) USING (document_id)
JOIN briefing_items USING (briefing_id)
