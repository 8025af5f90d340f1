WITH lines AS (
    SELECT briefing_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place, space
    FROM (SELECT briefing_id, regexp_split_to_array(trim(text, space), '\r\n|[\n-\r\x{85}\x{2028}\x{2029}]')
        AS parts, space
          FROM (SELECT *, array_to_string([chr(code::INT) FOR code IN range(9, 12289)
                                           IF regexp_matches(chr(code::INT), '[\t-\r\x{85}\p{Z}]')], '') AS space
                FROM briefings))),
items AS (
    SELECT *, trim(ltrim(line, '•'), space) AS item, starts_with(trim(line, space), '•') AS bullet
    FROM lines
    QUALIFY IF(bool_or(bullet) OVER (PARTITION BY briefing_id), bullet, item <> ''))
SELECT briefing_id, (row_number() OVER (PARTITION BY briefing_id ORDER BY place))::INT AS position,
       CASE WHEN bold.head <> '' THEN trim(bold.head, space) WHEN plain.head <> '' THEN plain.head ELSE item END
           AS headline,
       IF(bold.head <> '', trim(bold.rest, space), plain.rest) AS body
FROM (SELECT *, regexp_extract(item, '^\*\*(.+?)\*\*[\t\p{Z}]*[-—]?(.*)', ['head', 'rest']) AS bold,
             regexp_extract(item, '^(.*?\.)[\t\p{Z}]+(.*)', ['head', 'rest']) AS plain
      FROM items)
