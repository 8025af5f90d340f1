SELECT video_id, count(*) AS point_count, pow(2, regr_slope(y, x)) AS doubling_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * ln(90)) AS views_at_90_days
FROM (SELECT DISTINCT video_id, report_date, days_since_published, ln(view_count) AS y, ln(days_since_published) AS x
      FROM video_snapshots WHERE view_count > 0 AND days_since_published >= 1 AND isfinite(days_since_published))
GROUP BY video_id
HAVING count(DISTINCT days_since_published) >= 5
