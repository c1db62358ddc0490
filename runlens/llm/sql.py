"""Brute-force DuckDB SQL reference implementations of some jobs, used by the tests to verify job output."""

DOCUMENT_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
), bags AS (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS total
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: coalesce(array_to_string(words[i:i + 4], ' '), '')
        )) AS shingle
        FROM worded
    )
    GROUP BY 1, 2
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM bags AS a JOIN bags AS b USING (shingle)
    GROUP BY one, other, a.total, b.total
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.total + b.total)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT one AS doc_id, min(other) AS class_id, count(*) AS class_size, one = min(other) AS kept
FROM reached
GROUP BY one
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""
