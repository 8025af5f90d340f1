-- DuckDB lower-cases İ to a plain i; the full Unicode rule adds a combining dot.
SELECT report_date, video_id, (row_number() OVER (PARTITION BY report_date, video_id ORDER BY place))::INT
           AS position, word
FROM (SELECT report_date, video_id, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
      FROM (SELECT report_date, video_id,
                   regexp_extract_all(lower(replace(title, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+') AS runs
            FROM video_metrics))
ANTI JOIN stop_words USING (word)
WHERE regexp_full_match(word, '[a-z]{3,}')
