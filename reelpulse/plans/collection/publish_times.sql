-- The instant behind each readable published_at text.
SELECT published_at,
       TRY_CAST(published_at || IF(regexp_matches(published_at, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ) AS published_ts
FROM (SELECT published_at FROM landed_videos UNION SELECT published_at FROM video_snapshots)
WHERE regexp_full_match(published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
  AND published_ts IS NOT NULL
