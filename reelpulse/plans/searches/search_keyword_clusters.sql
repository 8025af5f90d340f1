WITH RECURSIVE
links AS (
    SELECT unnest([keyword_ord_a, keyword_ord_b]) AS keyword_ord, unnest([keyword_ord_b, keyword_ord_a]) AS other
    FROM search_keyword_overlap WHERE 10 * shared_videos >= videos_a + videos_b - shared_videos),
reached AS (
    SELECT keyword_ord, keyword_ord AS origin FROM search_hits
    UNION SELECT other, origin FROM reached JOIN links USING (keyword_ord)),
members AS (SELECT keyword_ord, min(origin) AS cluster_id FROM reached GROUP BY keyword_ord)
SELECT *
FROM members
JOIN (SELECT cluster_id, count(DISTINCT keyword_ord) AS cluster_size, count(DISTINCT video_id) AS cluster_videos
      FROM members JOIN search_hits USING (keyword_ord) GROUP BY cluster_id) USING (cluster_id)
