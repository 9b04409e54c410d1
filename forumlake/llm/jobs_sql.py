"""Brute-force DuckDB SQL reference queries for the jobs that have exact results."""

ARCHIVED_PAGES = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), placed AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM placed
"""

_FINITE_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

HIGHEST_INNER_PRODUCTS = f"""
WITH whole AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)) AS vector
    FROM ({_FINITE_VECTORS})
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

_COMPONENTS = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), components AS (
    SELECT id, min(other) AS root FROM reached GROUP BY id
)
"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 3, 1)),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4])))
        AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
       component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE vectors AS (
    SELECT *, sqrt(list_inner_product(vector, vector)) AS norm
    FROM ({_FINITE_VECTORS}) WHERE norm > 0
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
    WHERE list_inner_product(a.vector, b.vector) >= 0.95 * a.norm * b.norm
), {_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE id = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""
