"""DuckDB reference implementations of the corpus queries expressible in SQL. Assumes unique ids."""

_CLASSES = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
classes AS (
    SELECT id, min(other) AS class_id,
        (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach GROUP BY id
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
        AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
),{_CLASSES}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes
"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE items AS (
    SELECT doc_id AS id, regexp_extract_all(lower(text), '[^\t-\r\x85\pZ]+') AS words FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM items WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),{_CLASSES}
SELECT id AS doc_id, class_id, n_links, id = class_id AS kept FROM classes
"""

# Ground truth for measuring the recall of the approximate nearest neighbor search.
EXACT_NEAREST_EMBEDDINGS = """
SELECT a.vec_id AS query_id, b.vec_id,
    list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) AS score
FROM embeddings a JOIN embeddings b ON a.vec_id <> b.vec_id
WHERE a.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY a.vec_id ORDER BY score DESC, b.vec_id) <= 5
"""
