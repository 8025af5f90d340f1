SELECT document_id, briefing_id IS NOT NULL AS has_file,
       regexp_replace(regexp_replace(coalesce(text, ''), '\r\n?', chr(10), 'g'),
                      '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text,
       coalesce(items, []) AS items
FROM (SELECT DISTINCT document_id FROM insight_documents)
LEFT JOIN (SELECT * FROM briefings
           QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY written_at DESC, briefing_id DESC) = 1)
    USING (document_id)
LEFT JOIN (SELECT briefing_id, list({headline: headline, body: body} ORDER BY position) AS items
           FROM briefing_items GROUP BY briefing_id) USING (briefing_id)
