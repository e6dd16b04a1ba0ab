"""Per-language interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it needs no word segmentation in any script, has no
out-of-vocabulary words, and can pack an n-gram into a single long. Spark counts every n-gram in the
corpus. Singleton n-grams give all their probability mass to the lower orders; otherwise the model
would memorize any gibberish in its training corpus. The model is stored as a table of shards, each
holding a sorted array of hashes and the corresponding values.

For scoring, frequent n-grams are broadcast with their probabilities. The rest are looked up in the
shards through a shuffle, which no longer has hot keys and returns the same exact values.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    element_at,
    explode,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fareledger.llm.arrays import (
    RaggedArray,
    run_start_mask,
    combine_hashes,
    search_sorted_keys,
)
from fareledger.llm.corpus import text_or_empty
from fareledger.llm.tasks import Columns, map_partitions, slice_batches
from fareledger.sources.scratch import Workspace

# These bytes never occur in valid UTF-8, so they can mark the start and end of a text.
BEGIN, END = 0xFE, 0xFF
ALPHABET_SIZE = 256

# Default discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

MAX_BROADCAST_NGRAMS = 2_000_000
MIN_BROADCAST_COUNT = 2

_ENTRIES_PER_SHARD = 250_000
_MAX_BUFFERED_COUNTS = 2_000_000
_SHARD_SCHEMA = "shard long, hashes array<long>, values array<double>"
_LOG_P_SCHEMA = "language long, gram long, log_p double"


def language_key() -> Column:
    """Hash a document's ``lang`` to a numeric key, treating null as a separate language."""
    return xxhash64(col("lang").cast("string"))


def extract_ngrams(texts: RaggedArray, order: int) -> RaggedArray:
    """Return the packed n-grams ending at each byte of each text and at its end marker."""
    widths = np.column_stack(
        [np.full(len(texts), order - 1), texts.lengths, np.ones(len(texts))]
    )
    markers = np.repeat(
        np.tile(np.uint8([BEGIN, 0, END]), len(texts)), widths.ravel().astype(int)
    )
    symbols = markers.copy()
    symbols[markers == 0] = texts.values
    padded = np.concatenate([np.zeros(7, np.uint8), symbols])
    byte_windows = np.ndarray(len(symbols), ">i8", padded, strides=(1,))
    ngrams = byte_windows.astype(np.int64)[markers != BEGIN] & (
        ALPHABET_SIZE**order - 1
    )
    return RaggedArray(ngrams, texts.offsets + np.arange(len(texts) + 1))


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partials, strict=True))
    sort_idx = np.argsort(ngrams, kind="stable")
    starts = np.flatnonzero(run_start_mask(ngrams[sort_idx]))
    return ngrams[sort_idx[starts]], np.add.reduceat(counts[sort_idx], starts)


def _count_partition(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts within a partition, flushing whenever the buffer fills up."""
    buffer, n_buffered = {}, 0

    def flush() -> Iterator[Columns]:
        while buffer:
            language, partials = buffer.popitem()
            ngrams, counts = _merge_counts(partials)
            yield {
                "language": np.full(len(ngrams), language),
                "gram": ngrams,
                "count": counts,
            }

    for batch in slice_batches(batches):
        for language in batch["language"].unique():
            texts = RaggedArray.of_texts(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            batch_counts = np.unique(
                extract_ngrams(texts, order).values, return_counts=True
            )
            buffer.setdefault(language.as_py(), []).append(batch_counts)
            n_buffered += len(batch_counts[0])
        if n_buffered > _MAX_BUFFERED_COUNTS:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _count_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Compute continuation counts (distinct preceding symbols) for the lower-order n-grams.

    N-grams at the start of a text have no preceding symbol, so they keep their raw counts.
    """
    levels = [counts]
    for n in range(order - 1, 0, -1):
        gram = col("gram").bitwiseAND(ALPHABET_SIZE**n - 1)
        is_text_start = shiftright(gram, 8 * (n - 1)) == BEGIN
        levels.append(
            levels[-1]
            .groupBy("language", gram.alias("gram"))
            .agg(
                F.sum(when(is_text_start, col("count")).otherwise(1)).alias("count"),
                F.sum("occurrences").alias("occurrences"),
            )
            .withColumn("n", lit(n))
        )
    return reduce(DataFrame.unionByName, levels[1:])


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts for each language and order from the counts of counts."""
    n_with_count = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    scale = try_divide(n_with_count[1], n_with_count[1] + 2 * n_with_count[2])
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * scale * try_divide(
            n_with_count[k + 1], n_with_count[k]
        )
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    return counts.groupBy("language", "n").agg(array(*discounts).alias("discounts"))


def _build_model_entries(counts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute discounted n-gram probabilities and context backoff weights (stored under ``-n``)."""
    count = col("count")
    context = shiftright("gram", 8)
    base_discount = element_at("discounts", least(count, lit(3)).cast("int"))
    discount = when(col("occurrences") > 1, base_discount).otherwise(count)
    context_window = Window.partitionBy("language", "n", context)
    weights = counts.join(discounts, ["language", "n"]).select(
        "language",
        "n",
        "gram",
        ((count - discount) / F.sum(count).over(context_window)).alias("own"),
        (
            F.sum(discount).over(context_window) / F.sum(count).over(context_window)
        ).alias("passed"),
        (col("gram") == F.min("gram").over(context_window)).alias("leads"),
    )
    prob = struct("n", "gram", col("own").alias("value"))
    backoff = struct(
        (-col("n")).alias("n"), context.alias("gram"), col("passed").alias("value")
    )
    entries = when(col("leads"), array(prob, backoff)).otherwise(array(prob))
    return weights.select("language", context.alias("context"), inline(entries)).filter(
        "value > 0"
    )


def _shard_id(context: Column, n_shards: int) -> Column:
    """Shard by language and the last two context symbols, shared by all but two backoff steps."""
    return pmod(xxhash64("language", context.bitwiseAND(0xFFFF)), lit(n_shards))


def _target_shard_ids(n_shards: int) -> Column:
    context, n = col("context"), F.abs("n")
    extended_context_shards = transform(
        sequence(lit(0), lit(ALPHABET_SIZE - 1)),
        lambda symbol: _shard_id(symbol * ALPHABET_SIZE + context, n_shards),
    )
    return (
        when(n == 1, sequence(lit(0), lit(n_shards - 1).cast("long")))
        .when(n == 2, array_distinct(extended_context_shards))
        .otherwise(array(_shard_id(context, n_shards)))
    )


def _hash_ngrams(
    language: np.ndarray, n: np.ndarray | int, gram: np.ndarray
) -> np.ndarray:
    return combine_hashes(combine_hashes(language, n), gram).view(np.int64)


def _pack_shard(entries: pa.Table) -> pa.Table:
    hashes = _hash_ngrams(
        *(entries[name].to_numpy() for name in ("language", "n", "gram"))
    )
    order = np.argsort(hashes)
    values = entries["value"].to_numpy()[order]
    return pa.table(
        {"shard": entries["shard"][:1], "hashes": [hashes[order]], "values": [values]}
    )


def _lookup_log_probs(order: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    language = queries["language"].to_numpy()
    gram = queries["gram"].to_numpy()
    hashes, values = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("hashes", "values")
    )

    def lookup(n: int, key: np.ndarray, default: float) -> np.ndarray:
        result = np.full(len(key), default)
        found, indices = search_sorted_keys(hashes, _hash_ngrams(language, n, key))
        result[found] = values[indices]
        return result

    probability = np.full(len(gram), 1 / ALPHABET_SIZE)
    for n in range(1, order + 1):
        suffix = gram & (ALPHABET_SIZE**n - 1)
        probability = (
            lookup(n, suffix, 0.0) + lookup(-n, suffix >> 8, 1.0) * probability
        )
    return pa.table({"language": language, "gram": gram, "log_p": np.log(probability)})


@dataclass
class FrequentNgrams:
    """Size-bounded lookup table of n-gram log-probabilities, sorted by hash."""

    order: int
    hashes: np.ndarray
    log_p: np.ndarray

    SCHEMA = "frequent_log_p double, rare_grams array<long>"

    def score(self, texts: RaggedArray, languages: np.ndarray) -> Columns:
        """Sum frequent n-gram log-probabilities per text and list the rare n-grams to look up."""
        ngrams = extract_ngrams(texts, self.order)
        encoded_langs = pa.array(languages).dictionary_encode()
        lang_tags = encoded_langs.indices.to_numpy().astype(np.int64) << 8 * self.order
        encoded = pa.array(
            ngrams.values | np.repeat(lang_tags, ngrams.lengths)
        ).dictionary_encode()
        lang_idx, gram = np.divmod(
            encoded.dictionary.to_numpy(), ALPHABET_SIZE**self.order
        )
        hashes = _hash_ngrams(
            encoded_langs.dictionary.to_numpy()[lang_idx], self.order, gram
        )
        found, indices = search_sorted_keys(self.hashes, hashes)
        log_p = np.zeros(len(found))
        log_p[found] = self.log_p[indices]
        codes = encoded.indices.to_numpy()
        rare_idx = np.flatnonzero(~found[codes])
        rare_grams = RaggedArray(
            ngrams.values[rare_idx], np.searchsorted(rare_idx, ngrams.offsets)
        )
        return {
            "frequent_log_p": ngrams.sums(log_p[codes]),
            "rare_grams": rare_grams.to_lists(),
        }


@dataclass(frozen=True)
class LanguageModel:
    """Materialized highest-order n-gram ``counts`` and the model ``shards`` estimated from them."""

    order: int
    counts: DataFrame
    shards: DataFrame
    n_shards: int

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add ``log_p`` (natural log) to distinct ``(language, gram)`` rows, even unseen ones."""
        order = self.order
        shard_id = _shard_id(shiftright("gram", 8), self.n_shards)
        return (
            ngrams.select("language", "gram", shard_id.alias("shard"))
            .groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
            .applyInArrow(
                lambda queries, shard: _lookup_log_probs(order, queries, shard),
                _LOG_P_SCHEMA,
            )
        )

    def frequent_grams(self, limit: int = MAX_BROADCAST_NGRAMS) -> FrequentNgrams:
        """Collect up to ``limit`` n-grams, using the lowest power-of-two count cutoff that fits."""
        candidates = self.counts.filter(col("count") >= MIN_BROADCAST_COUNT)
        bit_length = length(F.bin("count"))
        histogram = dict(candidates.groupBy(bit_length).count().collect())
        top_bins = [
            n
            for n in histogram
            if sum(v for k, v in histogram.items() if k >= n) <= limit
        ]
        table = self.log_probabilities(
            candidates.filter(bit_length.isin(top_bins))
        ).toArrow()
        hashes = _hash_ngrams(
            table["language"].to_numpy(), self.order, table["gram"].to_numpy()
        )
        sort_idx = np.argsort(hashes)
        return FrequentNgrams(
            self.order, hashes[sort_idx], table["log_p"].to_numpy()[sort_idx]
        )


def train_language_model(
    docs: DataFrame, work: Workspace, order: int = 5
) -> LanguageModel:
    """Train a model for each ``lang`` on all of its texts, storing the tables in ``work``."""
    if not 2 <= order <= 5:
        raise ValueError("The order must be between 2 and 5.")
    texts = docs.select(language_key().alias("language"), text_or_empty().alias("text"))
    partial_counts = map_partitions(
        texts, partial(_count_partition, order), "language long, gram long, count long"
    )
    highest_order_counts, metrics = work.store_measured(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count")),
        rows=F.count("*"),
    )
    counts = highest_order_counts.withColumns(
        {"n": lit(order), "occurrences": col("count")}
    )
    counts = counts.unionByName(work.store(_count_lower_orders(counts, order)))
    n_shards = math.ceil((2 * metrics["rows"] + 1) / _ENTRIES_PER_SHARD)
    shards = (
        _build_model_entries(counts, work.store(_estimate_discounts(counts)))
        .withColumn("shard", explode(_target_shard_ids(n_shards)))
        .drop("context")
        .groupBy("shard")
        .applyInArrow(_pack_shard, _SHARD_SCHEMA)
    )
    return LanguageModel(order, highest_order_counts, work.store(shards), n_shards)
