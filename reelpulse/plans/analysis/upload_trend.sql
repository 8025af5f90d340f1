SELECT report_date, weeks_ago, IF(weeks_ago = 0, 'This week', weeks_ago || 'w ago') AS label, count(*) AS upload_count
FROM (SELECT report_date, floor(days_since_published / 7)::INT AS weeks_ago
      FROM video_metrics WHERE days_since_published <= 90)
GROUP BY ALL
