-- The distinct words of each video's newest title.
SELECT DISTINCT video_id, word FROM title_words JOIN latest_videos USING (report_date, video_id)
