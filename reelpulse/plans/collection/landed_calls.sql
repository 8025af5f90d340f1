-- Every call of the three sources, copies included; answer is its JSON if it is usable.
SELECT *,
       CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END
           AS answer
FROM (SELECT 'search' AS source, * FROM search_responses
      UNION ALL BY NAME SELECT 'video' AS source, * FROM video_responses
      UNION ALL BY NAME SELECT 'channel' AS source, * FROM channel_responses)
