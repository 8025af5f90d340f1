SELECT report_date, video_id, published_ts,
       IF(age IS NULL, 0, printf('%.1f', greatest(age, 0.1))::DOUBLE) AS days_since_published,
       coalesce(age <= 90, true) AS in_lookback
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us(published_ts)) / 1e6 / 86400 AS age
      FROM video_details LEFT JOIN publish_times USING (published_at))
