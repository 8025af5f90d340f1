SELECT report_date, keyword_ord, place::INT AS hit_pos, keyword, item ->> '$.id.videoId' AS video_id
FROM (SELECT source, response_id, keyword_ord, keyword
      FROM landed_calls
      WHERE source = 'search' AND answer IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY report_date, keyword_ord ORDER BY fetched_at DESC, response_id DESC) = 1)
JOIN landed_items USING (source, response_id)
WHERE place <= 50 AND video_id <> ''
