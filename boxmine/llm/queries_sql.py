"""Brute-force DuckDB SQL reference implementations of the vector and Jaccard queries."""

_FINITE = "len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"


def _lloyd_ctes(n_passes: int) -> str:
    """Build k-means CTEs deriving ``centres`` and ``nearest`` from ``points`` and ``centres_0``."""
    ctes = []
    for n in range(n_passes + 1):
        ctes += [
            f"""nearest_{n} AS MATERIALIZED (
                SELECT vec_id, part, entry, CAST(sum((x - c) * (x - c)) AS BIGINT) AS distance
                FROM points JOIN centres_{n} USING (part, place) GROUP BY vec_id, part, entry
                QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)
            """,
            f"""centres_{n + 1} AS MATERIALIZED (
                SELECT part, entry, place, coalesce(CAST(floor(sum(x) / count(x)) AS BIGINT), c) c
                FROM centres_{n} LEFT JOIN (FROM points JOIN nearest_{n} USING (vec_id, part))
                USING (part, entry, place) GROUP BY part, entry, place, centres_{n}.c)""",
        ]
    final_ctes = (
        f"{table} AS (FROM {table}_{n_passes})" for table in ("centres", "nearest")
    )
    return ",\n".join([*ctes[:-1], *final_ctes])


VECTOR_CODES = f"""WITH
kept AS (FROM embeddings WHERE {_FINITE}),
points AS (
    SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS place,
           (generate_subscripts(embedding, 1) - 1) * 8 // len(embedding) AS part,
           CAST(floor(4096 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS x
    FROM kept),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept),
centres_0 AS (
    SELECT part, entry, place, x AS c FROM points JOIN seeds USING (vec_id) WHERE entry < 16),
{_lloyd_ctes(6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       CAST(sum(distance) AS BIGINT) AS error,
       CAST(sum(sum(distance)) OVER (PARTITION BY label) AS BIGINT) AS label_error,
       (SELECT sha256(string_agg(c, ',' ORDER BY part, entry, place)) FROM centres)
       AS codebooks_sha256
FROM nearest JOIN kept USING (vec_id) GROUP BY vec_id, label"""

VECTOR_CLUSTERS = f"""WITH
kept AS (FROM embeddings WHERE len(embedding) = 64 AND {_FINITE}),
points AS (
    SELECT vec_id, 0 AS part, generate_subscripts(embedding, 1) AS place,
           CAST(floor(64 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS x
    FROM kept),
seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS entry FROM kept),
centres_0 AS (
    SELECT part, entry, place, x AS c FROM points JOIN seeds USING (vec_id) WHERE entry < 16),
{_lloyd_ctes(3)},
digests AS (
    SELECT entry, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256
    FROM centres GROUP BY entry)
SELECT vec_id, CAST(entry AS INTEGER) AS cluster, distance,
       CAST(sum(distance) OVER (PARTITION BY entry) AS BIGINT) AS cluster_inertia,
       CAST(sum(distance) OVER () AS BIGINT) AS inertia, centroid_sha256
FROM nearest JOIN digests USING (entry)"""

JACCARD_GROUPS = r"""WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
spelled AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM spelled QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
