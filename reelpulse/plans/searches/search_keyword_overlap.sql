WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY keyword_ord) AS videos
               FROM (SELECT DISTINCT keyword_ord, video_id FROM search_hits))
SELECT a.keyword_ord AS keyword_ord_a, b.keyword_ord AS keyword_ord_b, count(*) AS shared_videos,
       a.videos AS videos_a, b.videos AS videos_b, count(*) / (a.videos + b.videos - count(*)) AS jaccard
FROM found AS a JOIN found AS b ON a.video_id = b.video_id AND a.keyword_ord < b.keyword_ord
GROUP BY a.keyword_ord, b.keyword_ord, a.videos, b.videos
