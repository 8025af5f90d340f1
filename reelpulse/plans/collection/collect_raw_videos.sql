SELECT report_date, video_id, title, channel_id, channel_title, published_at, days_since_published,
       view_count, like_count, comment_count, thumbnail_url, coalesce(subscriber_count, 0) AS subscriber_count,
       search_keyword
FROM video_details
JOIN first_keyword_credit USING (report_date, video_id)
JOIN video_age_lookback USING (report_date, video_id)
LEFT JOIN channel_subscribers USING (report_date, channel_id)
WHERE in_lookback
