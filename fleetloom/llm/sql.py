"""Reference implementations of the deduplication queries in DuckDB SQL. Brute force, so only for small tables."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WITHOUT_REPEATED_WORDS = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_EXPR.format("text")} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER onward AS content FROM words
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER onward = 13),
    repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
    removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
        FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(content, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)
"""

WITHOUT_REPEATED_BYTES = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
    suffixes AS (
        SELECT doc_id, place, content[place:place + 199] AS prefix
        FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM texts)),
    starts AS (
        SELECT doc_id, place, hex(prefix[1:1]) AS byte,
               octet_length(prefix) = 200 AND count(*) OVER (PARTITION BY prefix) > 1 AS repeats
        FROM suffixes),
    bytes AS (
        SELECT *, bool_or(repeats) OVER (in_order ROWS 199 PRECEDING) AS removed,
               bool_or(repeats) OVER (in_order ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows_removed
        FROM starts WINDOW in_order AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM texts LEFT JOIN bytes USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_EXPR.format(_LOWERCASE_EXPR)} AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[place:place + 4], ' ')
            FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
        FROM texts),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
