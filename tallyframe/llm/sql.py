"""DuckDB reference SQL for the corpus queries. Compares strings, not hashes; small tables only."""

from string import ascii_lowercase, ascii_uppercase

_ROWS = "SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text FROM documents"
_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _posexplode_sql(parts: str, alias: str, table: str = "texts") -> str:
    """Build SQL that explodes a list into one row per element, with 1-based position `place`."""
    return f"""
    SELECT * EXCLUDE (text, parts), unnest(parts) AS {alias}, generate_subscripts(parts, 1) AS place,
           len(parts) AS size
    FROM (SELECT *, {parts} AS parts FROM {table})"""


def _ngram_sql(column: str, length: int) -> str:
    """Build SQL for the space-separated n-gram of up to `length` elements starting at each row."""
    frame = f"ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING"
    return (
        f"string_agg({column}, ' ') OVER (PARTITION BY row_id ORDER BY place {frame})"
    )


def _covered(is_start: str, length: int) -> str:
    """Build SQL that flags elements in a span of `length` starting where `is_start` is true."""
    return f"bool_or({is_start}) OVER (PARTITION BY row_id ORDER BY place ROWS {length - 1} PRECEDING)"


def _leave_one_out_count_sql(ngram: str) -> str:
    """Build SQL that counts an n-gram's occurrences in all other documents."""
    count_prefix = f"count({ngram}) OVER (PARTITION BY {ngram}"
    return f"{count_prefix}) - {count_prefix}, row_id)"


REPEATED_TEXT_REMOVALS = f"""
WITH texts AS MATERIALIZED ({_ROWS}),
bytes AS ({_posexplode_sql("regexp_extract_all(hex(encode(text)), '..')", "byte")}),
strings AS (
    SELECT *, {_ngram_sql("byte", 50)} AS string, coalesce(doc_id, 9223372036854775807) AS turn FROM bytes
),
judged AS (
    SELECT * EXCLUDE (string),
           place + 49 <= size AND turn > min(turn) OVER (PARTITION BY string) AS repeats
    FROM strings
),
marked AS (SELECT *, {_covered("repeats", 50)} AS removed FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER before AS opens
    FROM marked WINDOW before AS (PARTITION BY row_id ORDER BY place)
)
SELECT texts.doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN runs USING (row_id)
GROUP BY row_id, texts.doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS MATERIALIZED ({_ROWS}),
words AS ({_posexplode_sql(f"regexp_extract_all({_LOWERED}, {_WORD})", "word")}),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n_shingles
    FROM (
        SELECT DISTINCT row_id, doc_id, {_ngram_sql("word", 4)} AS shingle
        FROM words QUALIFY place = 1 OR place + 3 <= size
    )
),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_id, b.row_id, a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT links.doc_id, other FROM links JOIN reached ON reached.doc_id = partner
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
LEFT JOIN (SELECT DISTINCT row_id, n_shingles FROM shingles) USING (row_id)
LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

LANGUAGE_MODEL_SCORES = f"""
WITH texts AS MATERIALIZED ({_ROWS}),
words AS ({_posexplode_sql(f"regexp_extract_all({_LOWERED}, {_WORD})", "word")}),
ngrams AS (
    SELECT *, lag(word) OVER before || ' ' || word AS pair,
           lag(word, 2) OVER before || ' ' || lag(word) OVER before || ' ' || word AS triple
    FROM words WINDOW before AS (PARTITION BY row_id ORDER BY place)
),
elsewhere AS (
    SELECT row_id, place, greatest(1, count(*) OVER () - size) AS n0,
           {_leave_one_out_count_sql("word")} AS n1, {_leave_one_out_count_sql("pair")} AS n2, {_leave_one_out_count_sql("triple")} AS n3
    FROM ngrams
),
scored AS (
    SELECT row_id, n1, least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS steps,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER context
                WHEN n2 > 0 THEN n2 / lag(n1) OVER context
                ELSE greatest(1, n1) / n0 END AS ratio
    FROM elsewhere WINDOW context AS (PARTITION BY row_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (steps > 0) AS n_backed_off,
       count(*) FILTER (n1 = 0) AS n_unknown,
       coalesce(fsum(log10(ratio) + steps * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (row_id)
GROUP BY row_id, doc_id
"""

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED ({_ROWS}),
words AS ({_posexplode_sql(f"regexp_extract_all(text, {_WORD})", "word")}),
phrases AS (
    SELECT *, {_ngram_sql("word", 3)} AS phrase,
           word = lag(word) OVER (PARTITION BY row_id ORDER BY place) AS echoes
    FROM words
),
judged AS (SELECT *, count(*) OVER (PARTITION BY row_id, phrase) > 1 AS repeats FROM phrases),
word_counts AS (
    SELECT row_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (repeated) AS n_repeat_words, count(*) FILTER (echoes) AS n_echo_words,
           count(*) FILTER (regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')) AS n_letter_words
    FROM texts LEFT JOIN (SELECT *, {_covered("repeats", 3)} AS repeated FROM judged) USING (row_id)
    GROUP BY row_id
),
measured AS (
    SELECT *, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM texts JOIN word_counts USING (row_id)
),
ledger AS (
    SELECT *, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::INT
           + 4 * (n_dup_lines > 2 AND 100 * n_dup_lines > 50 * len(lines))::INT
           + 8 * (100 * n_symbols > 10 * n_words)::INT
           + 16 * (word_chars < 2 * n_words)::INT
           + 32 * (word_chars > 15 * n_words)::INT
           + 64 * (100 * n_capitals > 40 * word_chars)::INT
           + 128 * (100 * n_letter_words < 70 * n_words)::INT
           + 256 * (100 * n_echo_words > 25 * n_words)::INT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules % 4 > 0 AS base_failed, failed_rules = 0 AS kept, failed_rules,
       2 AS policy_version
FROM ledger
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED ({_ROWS}),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, item_id::VARCHAR AS item_id, text FROM benchmark
),
item_words AS ({_posexplode_sql(f"regexp_extract_all({_LOWERED}, {_BARE_WORD})", "word", "items")}),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, string_split({_ngram_sql("word", 10)}, ' ') AS phrase
    FROM item_words QUALIFY place = 1 OR place + 9 <= size
),
words AS ({_posexplode_sql(f"regexp_extract_all({_LOWERED}, {_BARE_WORD})", "word")}),
onward AS (
    SELECT row_id, place, string_split({_ngram_sql("word", 10)}, ' ') AS ahead,
           unnest((SELECT list(DISTINCT len(phrase)) FROM windows)) AS width
    FROM words
),
hits AS (
    SELECT row_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM onward JOIN windows ON ahead[:width] = phrase
)
SELECT doc_id, len(regexp_extract_all({_LOWERED}, {_BARE_WORD})) AS n_words,
       coalesce(hit_words, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts
LEFT JOIN (
    SELECT row_id, count(DISTINCT hit) AS hit_words, list_distinct(list(item_id)) AS ids
    FROM hits GROUP BY row_id
) USING (row_id)
"""
