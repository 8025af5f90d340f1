SELECT video_id,
       last(COLUMNS(['title', 'channel_id', 'view_count', 'like_count', 'comment_count'])
            ORDER BY fetched_at, response_id, place),
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(DISTINCT response_id)
           AS fetch_count
FROM landed_videos
GROUP BY video_id
