-- The days that have rows, numbered, each with the one before it.
SELECT report_date, row_number() OVER days AS run, lag(report_date) OVER days AS previous_date
FROM (SELECT DISTINCT report_date FROM video_snapshots)
WINDOW days AS (ORDER BY report_date)
