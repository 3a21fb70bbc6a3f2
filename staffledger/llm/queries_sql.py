"""Brute-force DuckDB reference SQL for the corpus queries that have a single exact result."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# Transitive closure: all nodes reachable from each node in the edge list ``links(here, there)``.
_REACHABILITY_CTE = """
    reach(here, reached) AS (
        SELECT here, here FROM links
        UNION
        SELECT reach.here, there FROM reach JOIN links ON links.here = reached
    )"""

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start : start + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM split)
        WHERE len(words) > 0
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links(here, there) AS (
        SELECT one.doc_id, other.doc_id FROM sized AS one JOIN sized AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
    ), {_REACHABILITY_CTE}
    SELECT doc_id,
           (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
           coalesce(min(reached), doc_id) AS component_id, component_id = doc_id AS kept
    FROM documents LEFT JOIN reach ON here = doc_id GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
               unnest([array_to_string(words[place : place + 34], ' ')
                       FOR place IN range(1, len(words) - 33)]) AS passage
        FROM split
    ), repeated AS (
        SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
    ), covered AS (
        SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split
    ), remaining AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept, '')) AS kept_sha256
    FROM split LEFT JOIN remaining USING (doc_id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
          AND len(list_filter(embedding, lambda value: value <> 0)) > 0
    ), links(here, there) AS (
        SELECT one.vec_id, other.vec_id
        FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector)
        WHERE one.vec_id <> other.vec_id
          AND list_cosine_similarity(one.vector, other.vector) >= 0.95
    ), {_REACHABILITY_CTE}
    SELECT vec_id, (SELECT count(*) FROM links WHERE here = vec_id) AS n_links,
           coalesce(min(reached), vec_id) AS component_id, component_id = vec_id AS kept
    FROM embeddings LEFT JOIN reach ON here = vec_id GROUP BY vec_id
"""

_FEATURE_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
# Bitwise CRC-32 of ``word``. 3988292384 is the reversed CRC-32 polynomial.
_CRC32_SQL = """
    xor(4294967295, list_reduce(
        [CAST('0x' || hex(encode(word))[bit // 8 * 2 + 1 : bit // 8 * 2 + 2] AS BIGINT) >> (bit % 8)
         FOR bit IN range(8 * strlen(word))],
        lambda crc, bits: xor(crc >> 1, (xor(crc, bits) & 1) * 3988292384), 4294967295
    ))"""

IMPORTANCE_RESAMPLING = f"""
    WITH features AS (
        SELECT doc_id, false AS in_target,
               unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_FEATURE_PATTERN})) AS word FROM documents
        UNION ALL
        SELECT NULL, true, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_FEATURE_PATTERN})) FROM benchmark
    ), hashed AS (
        SELECT * FROM features JOIN (
            SELECT word, {_CRC32_SQL} % 10000 AS bucket FROM (SELECT DISTINCT word FROM features)
        ) USING (word)
    ), counts AS (
        SELECT bucket, count_if(in_target) AS t, count_if(NOT in_target) AS s
        FROM hashed GROUP BY bucket
    ), gains AS (
        SELECT bucket, floor(1000 * ln(CAST(t + 1 AS DOUBLE) * (sum(s) OVER () + 10000)
                                    / (CAST(s + 1 AS DOUBLE) * (sum(t) OVER () + 10000)))) AS gain
        FROM counts
    ), weights AS (
        SELECT doc_id, count(*) AS n_features, sum(gain) AS weight
        FROM hashed JOIN gains USING (bucket) WHERE NOT in_target GROUP BY doc_id
    ), scored AS (
        SELECT doc_id, coalesce(n_features, 0) AS n_features,
               CAST(coalesce(weights.weight, 0) AS BIGINT) AS weight,
               CAST(coalesce(weights.weight, 0) + floor(-1000 * ln(-ln(
                   (CAST(CAST('0x' || sha256('2024:' || doc_id)[:8] AS BIGINT) AS DOUBLE) + 0.5)
                   / 4294967296
               ))) AS BIGINT) AS score
        FROM documents LEFT JOIN weights USING (doc_id)
    ), drawn AS (
        SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
        FROM scored WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10
    )
    SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
"""


def _build_nearest_centroids_cte(number: int) -> str:
    return f"""
    nearest_{number} AS MATERIALIZED (
        SELECT vec_id, position, entry, distance FROM (
            SELECT vec_id, position, entry, sum((value - centre) * (value - centre)) AS distance
            FROM components JOIN codebooks_{number} USING (position, place) GROUP BY ALL
        ) QUALIFY row_number() OVER (PARTITION BY vec_id, position ORDER BY distance, entry) = 1
    )"""


def _build_kmeans_iteration_ctes(number: int) -> str:
    return f"""{_build_nearest_centroids_cte(number)}, codebooks_{number + 1} AS MATERIALIZED (
        SELECT position, place, entry, coalesce(mean, centre) AS centre
        FROM codebooks_{number} LEFT JOIN (
            SELECT place, entry, CAST(floor(sum(value) / count(*)) AS BIGINT) AS mean
            FROM components JOIN nearest_{number} USING (vec_id, position) GROUP BY ALL
        ) USING (place, entry)
    )"""


VECTOR_CODES = f"""
    WITH usable AS (
        SELECT vec_id, embedding, label, row_number() OVER (ORDER BY vec_id) - 1 AS number
        FROM embeddings
        WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
    ), components AS MATERIALIZED (
        SELECT vec_id, number, place, place // width AS position,
               CAST(floor(4096 * CAST(component AS DOUBLE)) AS BIGINT) AS value
        FROM (SELECT vec_id, number, len(embedding) // 8 AS width, unnest(embedding) AS component,
                     unnest(range(len(embedding))) AS place FROM usable)
    ), codebooks_0 AS (
        SELECT position, place, number AS entry, value AS centre FROM components WHERE number < 16
    ), {",".join(map(_build_kmeans_iteration_ctes, range(6)))}, {_build_nearest_centroids_cte(6)}, codes AS (
        SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY position) AS code,
               CAST(sum(distance) AS BIGINT) AS error
        FROM nearest_6 GROUP BY vec_id
    )
    SELECT vec_id, code, error, CAST(sum(error) OVER (PARTITION BY label) AS BIGINT) AS label_error,
           (SELECT sha256(string_agg(centre, ',' ORDER BY position, entry, place)) FROM codebooks_6)
               AS codebooks_sha256
    FROM codes JOIN usable USING (vec_id)
"""
