WITH RECURSIVE
names AS (SELECT DISTINCT channel_id, channel_title FROM video_snapshots
    WHERE channel_id <> '' AND channel_title <> ''),
reached AS (
    SELECT channel_id, channel_id AS origin FROM names
    UNION
    SELECT namesake.channel_id, origin
    FROM reached JOIN names USING (channel_id) JOIN names AS namesake USING (channel_title)),
members AS (SELECT channel_id, min(origin) AS group_id FROM reached GROUP BY channel_id)
SELECT *, group_channels > 1 OR group_titles > 1 AS ambiguous
FROM members
JOIN (SELECT group_id, count(DISTINCT channel_id) AS group_channels, count(DISTINCT channel_title) AS group_titles
      FROM members JOIN names USING (channel_id) GROUP BY group_id) USING (group_id)
