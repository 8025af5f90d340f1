SELECT keyword_ord, keyword, coalesce(calls, 0) AS calls, count(video_id) AS finds,
       count(*) FILTER (keyword_ord = first_finder) AS credited_finds,
       count(*) FILTER (finders = 1) AS exclusive_finds,
       count(DISTINCT video_id) AS distinct_videos
FROM search_keywords
LEFT JOIN (SELECT keyword_ord, count(DISTINCT response_id) AS calls FROM search_responses GROUP BY ALL)
    USING (keyword_ord)
LEFT JOIN (SELECT *, min(keyword_ord) OVER find AS first_finder, count(*) OVER find AS finders
           FROM (SELECT DISTINCT keyword_ord, report_date, video_id FROM search_hits)
           WINDOW find AS (PARTITION BY report_date, video_id)) USING (keyword_ord)
GROUP BY keyword_ord, keyword, calls
