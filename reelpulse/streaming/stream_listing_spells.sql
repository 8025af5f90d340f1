SELECT video_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS days_seen,
       first(view_count ORDER BY report_date) AS first_views, last(view_count ORDER BY report_date) AS last_views
FROM (SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY video_id ORDER BY report_date) AS spell
      FROM (SELECT *, report_date - lag(report_date) OVER (PARTITION BY video_id ORDER BY report_date) AS gap
            FROM (SELECT DISTINCT video_id, report_date, view_count FROM video_snapshots)))
GROUP BY video_id, spell
