WITH watched AS (
    SELECT video_id, view_count, round(engagement_rate * 100) AS hundredths,
           count(*) OVER () AS all_videos, sum(hundredths) OVER () AS all_hundredths
    FROM latest_videos WHERE view_count >= 1000)
SELECT word, count(*) AS video_count, avg(hundredths) / 100 AS word_mean,
       (all_hundredths - sum(hundredths)) / nullif(all_videos - count(*), 0) / 100 AS other_mean,
       word_mean / IF(other_mean < 0.01, 0.01, other_mean) AS lift,
       median(view_count) AS median_views
FROM watched JOIN latest_words USING (video_id)
GROUP BY word, all_videos, all_hundredths
HAVING count(*) >= 5
