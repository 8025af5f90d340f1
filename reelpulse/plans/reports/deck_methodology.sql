SELECT niche, report_date, date_collected, 'Last 90 days' AS time_window, videos_text,
       coalesce(keywords_used, []) AS keywords_used
FROM deck_summary
LEFT JOIN (SELECT niche, list(keyword ORDER BY keyword_ord) AS keywords_used FROM search_keywords GROUP BY niche)
    USING (niche)
