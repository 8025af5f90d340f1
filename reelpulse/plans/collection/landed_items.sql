-- Every entry of every usable response, once, with its place from 1.
SELECT source, response_id, report_date, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
FROM (SELECT DISTINCT source, response_id, report_date, fetched_at, json_extract(answer, '$.items[*]') AS items
      FROM landed_calls)
