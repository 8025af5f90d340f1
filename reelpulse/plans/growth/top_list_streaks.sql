SELECT niche, video_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS report_days,
       min(place)::INT AS best_position, max(report_date) = (SELECT max(report_date) FROM video_snapshots) AS ongoing
FROM (SELECT *, run - row_number() OVER (PARTITION BY niche, video_id ORDER BY run) AS streak
      FROM (SELECT *, row_number() OVER (PARTITION BY niche, report_date ORDER BY view_count DESC, video_id) AS place
            FROM niche_videos QUALIFY place <= 10)
      JOIN run_calendar USING (report_date))
GROUP BY niche, video_id, streak
