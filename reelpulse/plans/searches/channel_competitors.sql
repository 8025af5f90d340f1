WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS keywords
    FROM (SELECT DISTINCT channel_id, search_keyword FROM video_snapshots
        WHERE channel_id <> '' AND search_keyword <> ''))
SELECT channel_id,
       (row_number() OVER (PARTITION BY channel_id ORDER BY similarity DESC, shared_keywords DESC, competitor_id))::INT
           AS position,
       competitor_id, shared_keywords, similarity
FROM (SELECT a.channel_id, b.channel_id AS competitor_id, count(*) AS shared_keywords,
             count(*) / (a.keywords + b.keywords - count(*)) AS similarity
      FROM found AS a JOIN found AS b ON a.search_keyword = b.search_keyword AND a.channel_id <> b.channel_id
      GROUP BY a.channel_id, b.channel_id, a.keywords, b.keywords)
QUALIFY position <= 5
