SELECT report_date, p90::DOUBLE AS p90_rate, count(*) OVER (PARTITION BY report_date) AS outlier_count,
       video_id, engagement_rate,
       'Highest engagement video: "' || left(coalesce(title, ''), 60) || '..." (' || engagement_rate ||
           '% engagement rate) — study this format' AS message
FROM video_metrics
JOIN (SELECT report_date, quantile_cont(engagement_rate::DECIMAL(18, 6), 0.9)::DECIMAL(18, 3) AS p90
      FROM video_metrics GROUP BY report_date) USING (report_date)
WHERE engagement_rate::DECIMAL(18, 3) > p90
QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY engagement_rate DESC, view_count DESC, video_id) = 1
