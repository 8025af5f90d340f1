SELECT *, tutorial_mean / greatest(other_mean, 0.01) AS lift,
       printf('Tutorial/how-to videos get %.1f× higher engagement — prioritize step-by-step format', lift) AS message
FROM (SELECT report_date,
             count(*) FILTER (is_tutorial) AS tutorial_count,
             count(*) FILTER (NOT is_tutorial) AS other_count,
             avg(round(engagement_rate * 100)) FILTER (is_tutorial) / 100 AS tutorial_mean,
             avg(round(engagement_rate * 100)) FILTER (NOT is_tutorial) / 100 AS other_mean
      FROM video_metrics GROUP BY report_date)
WHERE tutorial_count >= 5 AND tutorial_mean > 1.1 * other_mean
