SELECT report_date,
       (row_number() OVER (PARTITION BY report_date ORDER BY count(*) DESC, min(met)))::INT AS position,
       word, count(*) AS count
FROM (SELECT report_date, word,
             row_number() OVER (PARTITION BY report_date ORDER BY view_count DESC, video_id, position) AS met
      FROM title_words JOIN video_metrics USING (report_date, video_id))
GROUP BY report_date, word
QUALIFY position <= 20
