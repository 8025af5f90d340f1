-- Each video's newest row.
SELECT * FROM video_metrics QUALIFY report_date = max(report_date) OVER (PARTITION BY video_id)
