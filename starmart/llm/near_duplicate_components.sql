WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
sets AS (
    SELECT
        doc_id,
        if(
            len(words) < 2,
            words,
            list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])])
        ) AS shingles
    FROM worded
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
-- Two sets with a similarity of 0.8 share a shingle among the rarest fifth of each, plus one.
rarest AS (
    SELECT doc_id, size, shingle
    FROM (SELECT *, count(*) OVER (PARTITION BY shingle) AS holders FROM held)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY holders, shingle) <= size // 5 + 1
),
candidates AS (
    SELECT DISTINCT x.doc_id AS a, y.doc_id AS b, x.size + y.size AS sizes
    FROM rarest AS x JOIN rarest AS y USING (shingle)
    WHERE x.doc_id <> y.doc_id AND 5 * least(x.size, y.size) >= 4 * greatest(x.size, y.size)
),
links AS (
    SELECT a, b
    FROM candidates JOIN sets AS x ON x.doc_id = a JOIN sets AS y ON y.doc_id = b
    WHERE 180 * len(list_intersect(x.shingles, y.shingles)) >= 80 * sizes
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
