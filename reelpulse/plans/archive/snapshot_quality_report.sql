SELECT report_date, count(DISTINCT video_id) AS video_count, count(video_id) - video_count AS repeated_rows,
       count(DISTINCT video_id) FILTER ((landed_at AT TIME ZONE 'UTC')::DATE > report_date) AS late_rows,
       count(DISTINCT video_id) FILTER (title IS NULL OR title = '') AS missing_titles,
       count(DISTINCT video_id) FILTER ((channel_id <> '' AND channel_title <> '') IS NOT TRUE) AS missing_channels,
       count(DISTINCT video_id) FILTER ((view_count | like_count | comment_count | subscriber_count) IS NULL)
           AS null_counts,
       count(DISTINCT video_id) FILTER (days_since_published IS NULL OR days_since_published IN (0, 'NaN'::DOUBLE))
           AS unknown_ages,
       count(DISTINCT video_id) FILTER (days_since_published > 90 AND NOT isnan(days_since_published))
           AS beyond_lookback,
       count(DISTINCT video_id) FILTER (like_count::HUGEINT + comment_count > view_count) AS excess_reactions
FROM (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
      FROM video_snapshots)
LEFT JOIN video_snapshots USING (report_date)
GROUP BY report_date
