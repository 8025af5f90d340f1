SELECT niche, report_date, document_id, written_at, (document ->> 'total_videos')::BIGINT AS total_videos,
       count(*) FILTER (is_current) OVER (PARTITION BY niche) AS report_days,
       count(*) FILTER (NOT is_current) OVER (PARTITION BY niche) AS replaced_reports
FROM readable_documents
QUALIFY is_current AND report_date = max(report_date) OVER (PARTITION BY niche)
