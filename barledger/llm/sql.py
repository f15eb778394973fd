"""Brute-force DuckDB SQL reference implementations of two queries, used by the tests."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[first : first + 4], ' ')
         FOR first IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * overlap >= 75 * (one.n_shingles + other.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

TOP_SCORING_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([two[1] * two[2] FOR two IN list_zip(asked.vector, other.vector)]), 0)
               AS score
    FROM quantised asked JOIN quantised other
      ON asked.vec_id <> other.vec_id AND len(asked.vector) = len(other.vector)
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, CAST(score AS BIGINT) AS score
FROM scored QUALIFY rank <= 5
"""
