SELECT * EXCLUDE (response_id, place)
FROM landed_videos
QUALIFY row_number() OVER (PARTITION BY report_date, video_id
    ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
