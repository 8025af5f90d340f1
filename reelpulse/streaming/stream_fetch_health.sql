SELECT source, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(DISTINCT response_id) AS calls,
       count(DISTINCT response_id) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
       count(DISTINCT response_id) FILTER (http_status = 403) AS refused_calls,
       count(DISTINCT response_id) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600e6) AS late_calls
FROM landed_calls
GROUP BY ALL
