SELECT report_date, coalesce(COLUMNS(* EXCLUDE report_date), 0)
FROM (SELECT report_date, count(DISTINCT keyword_ord) AS searches FROM landed_calls GROUP BY ALL)
LEFT JOIN (SELECT report_date, count(DISTINCT keyword_ord) AS searches_with_hits, count(*) AS hits
           FROM search_hits GROUP BY ALL) USING (report_date)
LEFT JOIN (SELECT report_date, count(*) AS unique_videos, count(*) FILTER (has_details) AS with_details
           FROM first_keyword_credit GROUP BY ALL) USING (report_date)
LEFT JOIN (SELECT report_date, count(*) AS kept_videos, count(DISTINCT nullif(channel_id, '')) AS channels,
                  count(DISTINCT answers.channel_id) AS channels_answered
           FROM collect_raw_videos LEFT JOIN channel_subscribers AS answers USING (report_date, channel_id)
           GROUP BY ALL) USING (report_date)
