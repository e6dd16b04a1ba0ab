"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

They are written for clarity rather than scale, and assume every document has a unique ``doc_id``.
"""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(source: str, key: str, width: int) -> str:
    """Build SQL selecting every ``width`` consecutive ``words`` as a ``phrase`` with its ``start``."""
    return f"""
    SELECT {key}, start,
           string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS length
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM {source})
    WINDOW ahead AS (
        PARTITION BY {key} ORDER BY start ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )
    QUALIFY length = {width} OR start = 1
    """


BASE_QUALITY_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, {_TEXT} AS text, regexp_extract_all({_TEXT}, {_NON_WHITESPACE_PATTERN}) AS words,
           [line FOR line IN string_split({_TEXT}, chr(10))
            IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS position
    FROM ({_word_windows_sql("texts", "doc_id", 5)})
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT position) AS covered FROM repeated GROUP BY 1)
USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM benchmark),
occurrences AS (
    SELECT doc_id, item_id, found.start, found.length
    FROM ({_word_windows_sql("texts", "doc_id", 13)}) found
    JOIN ({_word_windows_sql("items", "item_id", 13)}) USING (phrase)
    UNION ALL
    SELECT doc_id, item_id, start, len(items.words)
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts) texts
    JOIN items ON word = items.words[1] AND len(items.words) < 13
    WHERE texts.words[start:start + len(items.words) - 1] = items.words
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS covered,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT *, unnest(range(start, start + length)) AS position FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT doc_id, phrase, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, phrase FROM ({_word_windows_sql("texts", "doc_id", 3)}))
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM shingles a JOIN shingles b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable(doc_id, source) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links USING (source)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT doc_id, min(source) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
"""
