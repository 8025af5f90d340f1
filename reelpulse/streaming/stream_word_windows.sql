SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, word))::INT AS position,
       word, count(*) AS mentions
FROM (SELECT report_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end, word FROM title_words)
GROUP BY window_end, word
QUALIFY position <= 20
