WITH dated AS (
    SELECT report_date, video_id, days_since_published <= 7 AS recent,
           count(*) FILTER (recent) OVER (PARTITION BY report_date) AS all_recent,
           count(*) FILTER (NOT recent) OVER (PARTITION BY report_date) AS all_older
    FROM video_metrics WHERE days_since_published > 0 AND days_since_published <= 90)
SELECT report_date,
       (row_number() OVER (PARTITION BY report_date
                           ORDER BY recent_videos / (older_videos + 1) DESC, recent_videos DESC, word))::INT
                               AS position,
       word, recent_videos, older_videos, (recent_videos / all_recent) / ((older_videos + 1) / (all_older + 1)) AS lift
FROM (SELECT report_date, all_recent, all_older, word,
             count(DISTINCT video_id) FILTER (recent) AS recent_videos,
             count(DISTINCT video_id) FILTER (NOT recent) AS older_videos
      FROM dated JOIN title_words USING (report_date, video_id) GROUP BY ALL)
WHERE recent_videos >= 2
QUALIFY position <= 20
