SELECT briefing_id, position, document_id,
       list_sort(list_intersect(coalesce(keywords, []), regexp_extract_all(
           lower(replace(headline || ' ' || body, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+'))) AS matched_words,
       matched_words <> [] AS grounded
FROM briefing_items
JOIN briefings USING (briefing_id)
JOIN readable_documents USING (document_id)
LEFT JOIN (SELECT document_id, list(name) AS keywords
           FROM document_entries ANTI JOIN stop_words ON name = word
           WHERE section = 'keywords' AND position <= 10 AND regexp_full_match(name, '[a-z]{3,}')
           GROUP BY document_id) USING (document_id)
