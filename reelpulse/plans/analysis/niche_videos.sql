-- The videos whose keyword is filed under a niche.
SELECT * EXCLUDE keyword
FROM video_metrics
JOIN (SELECT keyword, first(niche ORDER BY keyword_ord) AS niche FROM search_keywords GROUP BY keyword)
  ON keyword = search_keyword
WHERE niche IS NOT NULL
