SELECT quota_day,
       count(*) FILTER (source = 'search') AS search_calls,
       count(*) FILTER (source = 'video') AS video_calls,
       count(*) FILTER (source = 'channel') AS channel_calls,
       sum(price)::BIGINT AS units,
       sum(IF(http_status = 200, 0, price))::BIGINT AS failed_units,
       min(fetched_at) FILTER (spent > 10000) AS exceeded_at
FROM (SELECT *, sum(price) OVER (PARTITION BY quota_day ORDER BY fetched_at) AS spent
      FROM (SELECT DISTINCT source, response_id, fetched_at, http_status, IF(source = 'search', 100, 1) AS price,
                   (fetched_at AT TIME ZONE 'America/Los_Angeles')::DATE AS quota_day
            FROM landed_calls))
GROUP BY quota_day
