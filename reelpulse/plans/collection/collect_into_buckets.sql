SELECT * FROM collect_raw_videos
