SELECT report_date, channel_id, count(*) AS video_count, count(subscriber_count) > 0 AS answered
FROM video_details LEFT JOIN channel_subscribers USING (report_date, channel_id)
WHERE channel_id <> ''
GROUP BY ALL
