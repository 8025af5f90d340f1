SELECT video_id, last(COLUMNS(['title', 'channel_id', 'channel_title', 'view_count', 'like_count', 'comment_count'])
                      ORDER BY report_date),
       first(search_keyword ORDER BY report_date) AS first_keyword,
       min(report_date) AS first_seen, max(report_date) AS last_seen, count(DISTINCT report_date) AS days_seen,
       max(view_count) AS peak_views
FROM video_snapshots
GROUP BY video_id
