SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY view_count DESC NULLS LAST, archived.video_id) AS position,
       nullif(video_id, '') AS video_id, nullif(title, '') AS title, nullif(channel_id, '') AS channel_id,
       nullif(channel_title, '') AS channel_title, nullif(published_at, '') AS published_at,
       days_since_published, view_count, like_count, comment_count, nullif(thumbnail_url, '') AS thumbnail_url,
       subscriber_count, nullif(search_keyword, '') AS search_keyword
FROM (SELECT DISTINCT * FROM video_snapshots) AS archived
