"""DuckDB SQL that states what text preparation jobs return, over views named like the tables."""

_DISTANCE = "CAST((p - q) * (p - q) // q AS BIGINT)"
_SHARE = "1 + 1000000000::HUGEINT * (n + 1) // (total + terms)"

# Every source and kept term is paired, used or not.
SOURCE_DIVERGENCE_SQL = rf"""
WITH words AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM words),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sizes AS (SELECT lang, count(*) AS terms, sum(n) AS total FROM kept GROUP BY ALL),
lang_shares AS (SELECT lang, term, {_SHARE} AS q FROM kept JOIN sizes USING (lang)),
sources AS (SELECT DISTINCT lang, source FROM words),
counts AS (
    SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n
    FROM sources s JOIN kept k USING (lang) LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) u USING (lang, source, term)
), totals AS (SELECT lang, source, count(*) AS terms, sum(n) AS total FROM counts GROUP BY ALL),
shares AS (SELECT lang, source, term, n, {_SHARE} AS p FROM counts JOIN totals USING (lang, source)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum({_DISTANCE}) AS value
    FROM shares a JOIN (SELECT lang, source, term, p AS q FROM shares) b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY ALL
), ranked AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, {_DISTANCE} FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
    CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS INTEGER) AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 200
"""

HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
        list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
        CAST(list_sum(list_transform(list_zip(a.v, b.v), lambda x: x[1] * x[2])) AS BIGINT) AS score
    FROM vectors a JOIN vectors b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id, CAST(row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT alike AND 80 * positive_score <= 100 * score AND score <= positive_score
QUALIFY rank <= 5
"""
