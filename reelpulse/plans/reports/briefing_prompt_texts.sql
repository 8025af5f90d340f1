-- The three texts that go into each document's prompt.
SELECT document_id,
       coalesce(string_agg(format('{} ({:,} views)', video, amount), chr(10) ORDER BY position)
                    FILTER (section = 'views' AND position <= 20), '') AS views_block,
       coalesce(string_agg(format('{} ({} engagement)', video, rate_text), chr(10) ORDER BY position)
                    FILTER (section = 'engagement' AND position <= 10), '') AS engagement_block,
       coalesce(string_agg(name, ', ' ORDER BY position) FILTER (section = 'keywords' AND position <= 10), '')
           AS keyword_line
FROM readable_documents
LEFT JOIN (SELECT *, format('- "{}" by {}', name, coalesce(entry ->> 'channel_title', '')) AS video
           FROM document_entries) USING (document_id)
GROUP BY document_id
