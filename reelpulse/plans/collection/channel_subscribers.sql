SELECT report_date,
       item ->> 'id' AS channel_id,
       coalesce(TRY_CAST(regexp_extract(item ->> '$.statistics.subscriberCount', '^[0-9]{1,18}$') AS BIGINT), 0)
           AS subscriber_count
FROM landed_items
WHERE source = 'channel' AND channel_id <> ''
QUALIFY row_number() OVER (PARTITION BY report_date, channel_id
                           ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
