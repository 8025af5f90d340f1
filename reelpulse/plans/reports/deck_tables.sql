SELECT niche, report_date, section, position, IF(length(name) > width, left(name, width) || '…', name) AS label,
       IF(section = 'engagement', rate_text, amount_text) AS value_text
FROM document_entries
JOIN (VALUES ('views', 40), ('engagement', 40), ('channels', 35)) AS tables (section, width) USING (section)
WHERE is_current AND position <= 8
