SELECT report_date, niche, sum(videos)::BIGINT AS video_count, sum(views)::BIGINT AS total_views,
       sum(views) / nullif(sum(sum(views)) OVER (PARTITION BY report_date), 0) AS view_share,
       rank() OVER (PARTITION BY report_date ORDER BY sum(views) DESC) AS niche_rank,
       count(channel_title) AS channel_count,
       first(channel_title ORDER BY views DESC, channel_title) FILTER (channel_title IS NOT NULL) AS top_channel,
       max(views) FILTER (channel_title IS NOT NULL) / nullif(sum(views), 0) AS top_channel_share
FROM (SELECT report_date, niche, channel_title, count(*) AS videos, sum(view_count) AS views
      FROM niche_videos GROUP BY ALL)
GROUP BY report_date, niche
