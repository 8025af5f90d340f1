SELECT isodow(published_ts AT TIME ZONE 'UTC')::INT AS weekday, hour(published_ts AT TIME ZONE 'UTC')::INT AS hour,
       count(*) AS video_count, median(views_per_day) AS median_views_per_day,
       avg(round(engagement_rate * 100)) / 100 AS mean_engagement
FROM latest_videos JOIN publish_times USING (published_at)
GROUP BY ALL
