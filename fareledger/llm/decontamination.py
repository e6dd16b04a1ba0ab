"""Benchmark contamination detection using a prefix-filtered set join in plain Spark SQL.

Each benchmark item is split into sliding word windows, and each window into shingles. A text can
only contain a window if it contains all its shingles, so with shingles ordered by corpus frequency,
the prefix filter needs only the rarest one. Only that prefix is joined with the texts. Length and
position filters then leave one candidate span per match, which is verified by comparing the words.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from fareledger.llm.corpus import (
    DOC_KEY,
    MAX_BROADCAST_BYTES,
    join_results,
    select_keyed_texts,
    bind_once,
    lookup_table,
    text_or_empty,
)
from fareledger.sources.scratch import Workspace, workspace

# A word is a run of ASCII digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"


def _words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )


def _window_starts(length: Column, width: Column) -> Column:
    """Explode into each 0-based offset, if any, where ``width`` words fit within ``length``."""
    return explode(when(length >= width, sequence(lit(0), length - width)))


def _shingle_hash(start: Column, width: Column, max_width: int) -> Column:
    """Hash ``width`` elements of ``words`` from ``start``. A collision only adds a candidate."""
    return xxhash64(
        *(when(width > n, get("words", start + n)) for n in range(max_width))
    )


def _extract_phrase(words: Column, start: Column, length: Column) -> Column:
    return array_join(F.slice(words, start + 1, length), " ")


def _extract_candidate_phrases(words: Column) -> Column:
    return transform(
        "places",
        lambda span: span.withField(
            "phrase", _extract_phrase(words, span["start"], span["length"])
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and distinct window, with its ``phrase`` and ``length`` in words."""
    length = col("length")
    return (
        benchmark.select(
            coalesce(col("item_id").cast("string"), lit("")).alias("item"),
            _words(text_or_empty()).alias("words"),
        )
        .withColumn("length", greatest(least(size("words"), lit(window_words)), lit(1)))
        .withColumn("start", _window_starts(size("words"), length))
        .select(
            "item",
            "length",
            _extract_phrase(col("words"), col("start"), length).alias("phrase"),
        )
        .distinct()
    )


def _shingle_windows(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle each distinct window. A window shorter than ``shingle_words`` yields one shingle."""
    width = least("length", lit(shingle_words))
    return (
        windows.select("phrase", "length")
        .distinct()
        .withColumn("words", split("phrase", " "))
        .withColumn("offset", _window_starts(col("length"), width))
        .withColumn("shingle", _shingle_hash(col("offset"), width, shingle_words))
        .drop("words")
    )


def _shingle_texts(texts: DataFrame, widths: list[int]) -> DataFrame:
    position = col("position")
    width = col("width")
    widths_array = lit(widths).cast("array<int>")
    return (
        texts.select(*DOC_KEY, _words(col("text")).alias("words"))
        .withColumn("width", explode(when(size("words") > 0, widths_array)))
        .withColumn("position", _window_starts(size("words"), width))
        .select(
            *DOC_KEY,
            "position",
            size("words").alias("n_words"),
            _shingle_hash(position, width, max(widths, default=1)).alias("shingle"),
        )
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle and its offset, unless it is absent from the corpus."""
    frequencies = occurrences.groupBy("shingle").count()
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("phrase", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.count") > 0)
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _find_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's candidate spans, where a window with a matching prefix would fit."""
    start = col("position") - col("offset")
    return (
        occurrences.join(prefixes, "shingle")
        .filter(col("length") <= col("n_words"))
        .filter(start.between(0, col("n_words") - col("length")))
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct(start.alias("start"), "length")).alias("places"))
    )


def _find_benchmark_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    work: Workspace,
    window_words: int,
    shingle_words: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    build_lookup = partial(lookup_table, work=work, max_bytes=max_broadcast_bytes)
    windows, metrics = work.store_measured(
        _build_benchmark_windows(benchmark, window_words),
        widths=collect_set(least("length", lit(shingle_words))),
    )
    shingles = _shingle_windows(windows, shingle_words)
    distinct_shingles = build_lookup(shingles.select("shingle").distinct())
    occurrences = work.store(
        _shingle_texts(texts, sorted(metrics["widths"])).join(
            distinct_shingles, "shingle", "semi"
        )
    )
    candidates = build_lookup(
        _find_candidates(
            occurrences, build_lookup(_select_prefix_shingles(shingles, occurrences))
        )
    )
    phrases = (
        texts.join(candidates, list(DOC_KEY))
        .select(
            *DOC_KEY, inline(bind_once(_words(col("text")), _extract_candidate_phrases))
        )
        .groupBy(*DOC_KEY, "length", "phrase")
        .agg(collect_set("start").alias("starts"))
    )
    items = windows.groupBy("phrase").agg(collect_set("item").alias("items"))
    covered = flatten(
        transform("starts", lambda pos: sequence(pos, pos + col("length") - 1))
    )
    return (
        phrases.join(build_lookup(items), "phrase")
        .withColumn("covered", covered)
        .groupBy(*DOC_KEY)
        .agg(
            size(array_distinct(flatten(collect_list("covered")))).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_list("items")))).alias(
                "item_ids"
            ),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns measuring each document's overlap with a benchmark of ``item_id`` and ``text``.

    Words are compared with A-Z lowercased. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter; an item without words has no windows. ``n_hit`` counts
    how many of a document's ``n_words`` are covered by a matching window. ``item_ids`` lists the
    matching items as sorted, distinct strings, with a null id as the empty string. A document is
    ``contaminated`` if it has hits and they cover at least ``min_hit_percent`` of its words. Null
    and empty texts have no words and are never contaminated. The result depends only on the text,
    regardless of the id or the number of duplicate rows.
    """
    with workspace(docs.sparkSession) as work:
        hits = _find_benchmark_matches(
            select_keyed_texts(docs),
            benchmark,
            work,
            window_words,
            shingle_words,
            max_broadcast_bytes,
        )
        hits = lookup_table(hits, max_bytes=max_broadcast_bytes)
    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    )
    n_hit = col("n_hit")
    return join_results(
        with_counts,
        hits,
        lambda result: {
            "n_hit": coalesce(result["n_hit"], lit(0)).cast("long"),
            "item_ids": coalesce(result["item_ids"], array()),
        },
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )
