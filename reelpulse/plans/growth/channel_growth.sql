SELECT *, subscribers - lag(subscribers) OVER weeks AS subscribers_gained,
       subscribers_gained / lag(subscribers) OVER weeks AS growth_rate
FROM (SELECT channel_id, date_trunc('week', report_date)::DATE AS week_start, count(DISTINCT video_id) AS video_count,
             last(subscriber_count ORDER BY report_date, subscriber_count) AS subscribers
      FROM video_snapshots WHERE channel_id <> '' AND subscriber_count > 0 GROUP BY ALL)
WINDOW weeks AS (PARTITION BY channel_id ORDER BY week_start)
