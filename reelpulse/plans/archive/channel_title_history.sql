SELECT channel_id, (row_number() OVER runs)::INT AS version, name AS channel_title, report_date AS valid_from,
       lead(report_date) OVER runs AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT *
      FROM (SELECT channel_id, report_date, first(channel_title ORDER BY view_count DESC, video_id) AS name
            FROM video_metrics WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL GROUP BY ALL)
      QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY channel_id ORDER BY report_date))
WINDOW runs AS (PARTITION BY channel_id ORDER BY report_date)
