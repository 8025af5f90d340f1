SELECT DISTINCT ON (report_date, video_id) report_date, * EXCLUDE report_date FROM video_snapshots
