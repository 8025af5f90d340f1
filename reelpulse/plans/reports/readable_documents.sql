-- Each document whose body is a JSON object, once; is_current marks the last one of its niche and day.
SELECT *, row_number() OVER (PARTITION BY niche, report_date ORDER BY written_at DESC, document_id DESC) = 1
           AS is_current
FROM (SELECT DISTINCT * EXCLUDE body, TRY_CAST(body AS JSON) AS document FROM insight_documents)
WHERE json_type(document) = 'OBJECT'
