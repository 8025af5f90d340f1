SELECT niche, report_date, coalesce(position, 1) AS position,
       coalesce(name, 'This report has no recommendations.') AS message
FROM readable_documents
LEFT JOIN (SELECT document_id, position, name FROM document_entries WHERE section = 'advice' AND position <= 5)
    USING (document_id)
WHERE is_current
