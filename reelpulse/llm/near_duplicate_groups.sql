WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))]) AS members
    FROM words WHERE len(words) > 0),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, two.doc_id AS other
    FROM shingles AS one JOIN shingles AS two USING (shingle)
    GROUP BY one.doc_id, two.doc_id, one.size, two.size
    HAVING 100 * count(*) >= 80 * (one.size + two.size - count(*))),
reach AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, coalesce(len(members), 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents
LEFT JOIN sets USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS least_id FROM reach GROUP BY doc_id) USING (doc_id)
