SELECT source, response_id, report_date,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'failed'
            WHEN answer IS NULL THEN 'malformed' WHEN entries IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
       coalesce(entries, 0)::INT AS item_count,
       coalesce(nameless, 0)::INT AS items_without_id,
       count(*) AS copies
FROM landed_calls
LEFT JOIN (SELECT source, response_id, count(*) AS entries,
                  count(*) FILTER (coalesce(item ->> IF(source = 'search', '$.id.videoId', '$.id'), '') = '')
                      AS nameless
           FROM landed_items GROUP BY ALL) USING (source, response_id)
GROUP BY ALL
