WITH rebuilt AS (
    SELECT niche, report_date, count(*)::DOUBLE AS total_videos,
           (sum(view_count) // count(*))::BIGINT::DOUBLE AS avg_views,
           trunc(median(view_count))::DOUBLE AS median_views,
           round_even(sum(round(engagement_rate * 100)) / count(*), 0) / 100 AS avg_engagement_rate,
           max(view_count)::DOUBLE AS max_views,
           count(DISTINCT channel_title)::DOUBLE AS total_unique_channels,
           count_if(days_since_published <= 3)::DOUBLE AS last_3_days,
           count_if(days_since_published <= 14)::DOUBLE AS last_14_days,
           count_if(days_since_published <= 60)::DOUBLE AS last_60_days
    FROM niche_videos
    GROUP BY niche, report_date),
stated AS (
    SELECT niche, report_date, split_part(path, '.', -1) AS figure, json_extract(document, '$.' || path) AS number
    FROM (SELECT *, unnest(
              ['total_videos']
              || ['summary_stats.' || name FOR name IN
                  ['avg_views', 'median_views', 'avg_engagement_rate', 'max_views', 'total_unique_channels']]
              || ['recency_segments.' || name FOR name IN coalesce(json_keys(document, '$.recency_segments'), [])
                  IF regexp_full_match(name, 'last_[0-9]+_days')]) AS path
          FROM readable_documents ANTI JOIN rebuilt USING (niche, report_date)
          WHERE is_current))
SELECT *, lag(report_date) OVER earlier AS previous_date, value - lag(value) OVER earlier AS change
FROM (SELECT * FROM (UNPIVOT rebuilt ON COLUMNS(* EXCLUDE (niche, report_date)) INTO NAME figure VALUE value)
      UNION ALL
      SELECT niche, report_date, figure, number::DOUBLE FROM stated
      WHERE json_type(number) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
WINDOW earlier AS (PARTITION BY niche, figure ORDER BY report_date)
