"""Reference DuckDB SQL for the queries, or query columns, that have an exact expected result."""

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_WORDS = rf"regexp_extract_all({_LOWERED.format(_TEXT)}, '[^\x20\x09-\x0D]+')"
_LINE_KEY = _LOWERED.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
_HOST = _LOWERED.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")

# The verdict is null when no rule matches.
RULED_URLS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id, {_HOST} AS host, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM located p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_LINES = f"""
WITH split AS (
    SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, {_LINE_KEY} AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT *, length(key) >= 20 AND holders >= 3 AND doc_id < keeper AS dropped
    FROM keyed JOIN (SELECT key, count(DISTINCT doc_id) AS holders, max(doc_id) AS keeper FROM keyed GROUP BY key)
    USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_COPY_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256({_TEXT}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_TEXT})
"""

VERBATIM_LEAKS = """
SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) AS contaminated FROM documents d
"""

# DuckDB has no CRC-32 function, so compute it bitwise over the id's digits with the reversed polynomial 0xEDB88320.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295
))"""

WORD_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32} % 5 = 1 AS held_out, unnest(list_append({_WORDS}, ' ')) AS token FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
       sum(log10((2 * coalesce(seen, 0) + 1) / (SELECT coalesce(sum(2 * seen + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
