SELECT document_id, section, position,
       IF(length(name) > width, regexp_replace(left(name, width), '[\t-\r\x{85}\p{Z}]+$', '') || '…', name) AS label,
       IF(section = 'engagement', rate, amount) AS value,
       CASE section WHEN 'views' THEN amount_text WHEN 'engagement' THEN rate_label
            WHEN 'channels' THEN format('{} ({} videos)', amount_text, videos) ELSE amount::VARCHAR END AS value_text
FROM document_entries
JOIN (VALUES ('views', 10, 45), ('engagement', 10, 45), ('keywords', 15, NULL), ('channels', 10, 30),
             ('uploads', NULL, NULL)) AS charts (section, shown, width) USING (section)
WHERE position <= coalesce(shown, position)
