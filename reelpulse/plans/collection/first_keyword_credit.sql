SELECT report_date, video_id,
       min(keyword_ord) AS keyword_ord,
       first(keyword ORDER BY keyword_ord) AS search_keyword,
       first(hit_pos ORDER BY keyword_ord, hit_pos) AS hit_pos,
       count(DISTINCT keyword_ord) AS keyword_count,
       count(fetched_at) > 0 AS has_details
FROM search_hits LEFT JOIN video_details USING (report_date, video_id)
GROUP BY report_date, video_id
