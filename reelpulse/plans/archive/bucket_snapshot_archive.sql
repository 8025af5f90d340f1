SELECT video_id, min(report_date) AS first_date, max(report_date) AS last_date,
       list({report_date: report_date, view_count: view_count} ORDER BY report_date) AS sightings
FROM (SELECT DISTINCT video_id, report_date, view_count FROM video_snapshots)
GROUP BY video_id
