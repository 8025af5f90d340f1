SELECT video_id, milestone::BIGINT AS milestone, min(report_date) AS reached_on,
       first(view_count ORDER BY report_date) AS view_count
FROM (SELECT *, unnest([1000, 10000, 100000, 1000000]) AS milestone,
             min(report_date) OVER (PARTITION BY video_id) AS first_seen
      FROM video_snapshots WHERE view_count IS NOT NULL)
WHERE view_count >= milestone
GROUP BY video_id, milestone, first_seen
HAVING reached_on > first_seen
