SELECT *,
       IF(view_count > 0, printf('%.2f', (like_count::DOUBLE + comment_count) / view_count * 100)::DOUBLE, 0)
           AS engagement_rate,
       printf('%.0f', view_count / nullif(days_since_published, 0))::BIGINT AS views_per_day,
       coalesce(regexp_matches(lower(replace(title, 'İ', 'i' || chr(775))), 'tutorial|how to|guide|step'), false)
           AS is_tutorial
FROM (SELECT DISTINCT report_date, video_id, nullif(title, '') AS title, nullif(channel_id, '') AS channel_id,
             nullif(channel_title, '') AS channel_title, nullif(published_at, '') AS published_at,
             IF(NOT isnan(days_since_published), days_since_published, 1) AS days_since_published,
             coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
             coalesce(comment_count, 0) AS comment_count, nullif(thumbnail_url, '') AS thumbnail_url,
             coalesce(subscriber_count, 0) AS subscriber_count, nullif(search_keyword, '') AS search_keyword
      FROM video_snapshots)
