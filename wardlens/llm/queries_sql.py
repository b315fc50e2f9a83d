"""DuckDB equivalents of the ``queries`` that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, stored.vec_id, list_dot_product(asked.vector, stored.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) asked
    JOIN vectors stored ON asked.vec_id != stored.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
