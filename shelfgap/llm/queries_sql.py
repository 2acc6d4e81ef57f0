"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

_WORD = r"'[^\x20\x09-\x0D]+'"

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), {_WORD}) AS words
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc, place, word, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM windows
), kept AS (
    SELECT * FROM repeats
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc, doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc)
GROUP BY doc, doc_id, n_words
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(
        text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 2, 2)),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS node, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reach(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reach JOIN links ON node = doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
       min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reach GROUP BY doc_id
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE sound AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM sound a JOIN sound b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reach JOIN links ON node = vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE node = vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reach GROUP BY vec_id
"""
