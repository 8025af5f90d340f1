-- Every video entry that has an id, typed.
SELECT report_date,
       item ->> 'id' AS video_id,
       coalesce(item ->> '$.snippet.title', '') AS title,
       coalesce(item ->> '$.snippet.channelId', '') AS channel_id,
       coalesce(item ->> '$.snippet.channelTitle', '') AS channel_title,
       coalesce(item ->> '$.snippet.publishedAt', '') AS published_at,
       coalesce(item ->> '$.snippet.thumbnails.high.url', '') AS thumbnail_url,
       coalesce(TRY_CAST(regexp_extract(item ->> '$.statistics.viewCount', '^[0-9]{1,18}$') AS BIGINT), 0)
           AS view_count,
       coalesce(TRY_CAST(regexp_extract(item ->> '$.statistics.likeCount', '^[0-9]{1,18}$') AS BIGINT), 0)
           AS like_count,
       coalesce(TRY_CAST(regexp_extract(item ->> '$.statistics.commentCount', '^[0-9]{1,18}$') AS BIGINT), 0)
           AS comment_count,
       fetched_at, response_id, place
FROM landed_items
WHERE source = 'video' AND (item ->> 'id') <> ''
