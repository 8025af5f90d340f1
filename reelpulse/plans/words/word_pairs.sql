WITH counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS videos FROM latest_words)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS pair_videos, a.videos AS videos_a, b.videos AS videos_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM latest_words) / (a.videos * b.videos) AS lift
FROM counted AS a JOIN counted AS b ON a.video_id = b.video_id AND a.word < b.word
GROUP BY a.word, b.word, a.videos, b.videos
HAVING count(*) >= 5
