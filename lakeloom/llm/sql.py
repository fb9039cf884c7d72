"""DuckDB reference queries for the corpus results that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

EXACT_COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

# Covers the text likelihood columns derived from exact counts. A single space is the end token.
WORD_LIKELIHOODS = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
