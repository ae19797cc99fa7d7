"""DuckDB SQL reference implementations of the exact queries, using brute force over all lines, windows and pairs."""

_SPACE = r"\x20\x09-\x0D"


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _split_words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{_SPACE}]+')"


LINE_DEDUP = f"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_ascii_lower("line")}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

SUFFIX_ARRAY_DEDUP = """
WITH bytes AS (
    SELECT doc_id, position, digits[2 * position + 1 : 2 * position + 200] AS ahead
    FROM (SELECT doc_id, hex(encode(text)) AS digits, unnest(range(strlen(text))) AS position FROM documents)
), windows AS (
    SELECT doc_id, position, ahead[1:2] AS byte,
        length(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, position) > 1 AS repeated
    FROM bytes
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 99 PRECEDING) AS removed FROM windows
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS opens FROM covered
)
SELECT doc_id, count(position) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT doc_id, {_split_words("text")} AS words FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), judged AS (
    SELECT *, len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(position) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[first : first + 4] FOR first IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_split_words(_ascii_lower("text"))} AS words FROM documents) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

TOP_K_SEARCH = """
WITH weights AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.weights, other.weights)::BIGINT AS score
    FROM weights AS query JOIN weights AS other ON query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""
