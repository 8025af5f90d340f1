SELECT channel_id, count(*) AS uploads, min(published_ts) AS first_upload, max(published_ts) AS last_upload,
       median(gap) AS median_gap_hours, max(gap) AS longest_gap_hours, (sum(view_count) // count(*))::BIGINT
           AS avg_views
FROM (SELECT *, (epoch_us(published_ts) - lag(epoch_us(published_ts)) OVER uploads) / 3.6e9 AS gap
      FROM latest_videos JOIN publish_times USING (published_at)
      WHERE channel_id IS NOT NULL
      WINDOW uploads AS (PARTITION BY channel_id ORDER BY published_ts))
GROUP BY channel_id
