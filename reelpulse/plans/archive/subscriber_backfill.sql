SELECT video.report_date, video_id, video.channel_id,
       IF(video.subscriber_count > 0, video.subscriber_count, coalesce(known, 0)) AS subscriber_count,
       IF(video.subscriber_count > 0, video.report_date, answer.report_date) AS source_date,
       coalesce(view_count, 0) / IF(video.subscriber_count > 0, video.subscriber_count, known) AS views_per_subscriber
FROM (SELECT DISTINCT * FROM video_snapshots) AS video
ASOF LEFT JOIN (SELECT channel_id, report_date, max(subscriber_count) AS known
                FROM video_snapshots WHERE subscriber_count > 0 AND channel_id <> '' GROUP BY ALL) AS answer
  ON video.channel_id = answer.channel_id AND video.report_date >= answer.report_date
