"""Document quality filtering based on repetition heuristics and per-language perplexity.

Gibberish has high perplexity, while boilerplate and repetitive text have low perplexity, so each
language gets both an upper and a lower bound. The bounds are derived from the spread of that
language's documents. They are not percentile cutoffs, so a corpus without outliers is kept in full.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    percentile,
    sqrt,
)

from fareledger.llm.arrays import (
    RaggedArray,
    combine_hashes,
    is_space,
    hash_word_windows,
    hash_words,
)
from fareledger.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    key_columns,
    text_or_empty,
)
from fareledger.llm.kneser_ney import (
    MAX_BROADCAST_NGRAMS,
    FrequentNgrams,
    LanguageModel,
    language_key,
    train_language_model,
)
from fareledger.llm.tasks import Columns, map_slices
from fareledger.sources.scratch import Workspace, materialize, workspace

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# Matches once per word that contains a letter or digit.
_WORD_PATTERN = r"[\pL\pN][^\x20\x09-\x0D]*"
_SCORE_KEY = (*DOC_KEY, "language")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the perplexity bounds.

    A text fails the base rules if it is below ``min_words`` or above ``max_repeat_percent``.

    Bounds are computed on log(log(perplexity)). They lie ``spreads_below`` and ``spreads_above``
    interquartile ranges (IQRs) from the language's median, with the IQR floored at ``min_spread``.
    Texts shorter than ``steady_words`` have higher variance, so their bounds are widened to match.
    A language has no bounds if fewer than ``min_documents`` of its documents pass the base rules.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spreads_below: float = 2.5
    spreads_above: float = 3.0
    min_spread: float = 0.03
    steady_words: int = 250
    min_documents: int = 20


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    windows, starts = hash_word_windows(words, REPEAT_WINDOW_WORDS)
    codes = (
        pa.array(combine_hashes(windows.values, windows.rows))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return words.sums(covered)


def compute_text_metrics(texts: RaggedArray) -> Columns:
    """Compute ``METRICS`` for each text, splitting words on ASCII whitespace."""
    in_word = ~is_space(texts.values)
    words = hash_words(texts, in_word)
    return {
        "n_words": words.lengths,
        "word_chars": texts.sums(in_word & (texts.values & 0xC0 != 0x80)),
        "n_symbols": texts.sums(_IS_SYMBOL[texts.values]),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.to_binaries().to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_document_metrics(
    docs: DataFrame, model: LanguageModel, work: Workspace, max_broadcast_grams: int
) -> DataFrame:
    """Compute ``METRICS`` and ``log_perplexity`` for each (document, language) pair."""
    broadcast_ngrams = docs.sparkSession.sparkContext.broadcast(
        model.frequent_grams(max_broadcast_grams)
    )

    def compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
        texts = RaggedArray.of_texts(batch["text"])
        scores = broadcast_ngrams.value.score(texts, batch["language"].to_numpy())
        return {
            **{name: batch[name] for name in _SCORE_KEY},
            "n_spelled": pc.count_substring_regex(batch["text"], _WORD_PATTERN),
            **compute_text_metrics(texts),
            **scores,
        }

    inputs = {**key_columns(), "language": language_key(), "text": text_or_empty()}
    metrics_schema = ", ".join(
        f"{name} long" for name in ("language", "n_spelled", *METRICS)
    )
    scored = map_slices(
        docs.select(*(column.alias(name) for name, column in inputs.items())),
        compute_batch_metrics,
        f"{DOC_KEY_SCHEMA}, {metrics_schema}, {FrequentNgrams.SCHEMA}",
    )
    scored = work.store(scored.dropDuplicates(list(_SCORE_KEY)))
    rare_ngrams = scored.select(*_SCORE_KEY, explode("rare_grams").alias("gram"))
    rare_log_probs = model.log_probabilities(
        rare_ngrams.select("language", "gram").distinct()
    )
    rare_totals = (
        rare_ngrams.join(rare_log_probs, ["language", "gram"])
        .groupBy(*_SCORE_KEY)
        .agg(F.sum("log_p").alias("rest"))
    )
    log_p = col("frequent_log_p") + coalesce("rest", lit(0.0))
    return scored.join(rare_totals, list(_SCORE_KEY), "left").select(
        *_SCORE_KEY, *METRICS, (-log_p / (col("n_spelled") + 1)).alias("log_perplexity")
    )


def _compute_quartiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute exact per-language quartiles of log(log(perplexity)), excluding base rule failures.

    Values are rounded to three decimals to limit the number of distinct values per language.
    """
    log_log_perplexity = F.round(log("log_perplexity"), 3)
    return (
        metrics.filter(~col("base_failed"))
        .groupBy("language")
        .agg(
            percentile(log_log_perplexity, [0.25, 0.5, 0.75]).alias("quartiles"),
            count("*").alias("documents"),
        )
        .filter(col("documents") >= rules.min_documents)
        .drop("documents")
    )


def _perplexity_bounds(rules: QualityRules) -> dict[str, Column]:
    q1, median, q3 = (col("quartiles")[n] for n in range(3))
    short_text_factor = sqrt(
        greatest(rules.steady_words / (col("n_words") + 1), lit(1.0))
    )
    spread = greatest(q3 - q1, lit(rules.min_spread)) * short_text_factor
    return {
        "min_perplexity": exp(exp(median - rules.spreads_below * spread)),
        "max_perplexity": exp(exp(median + rules.spreads_above * spread)),
    }


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
    max_broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Add ``METRICS``, perplexity, perplexity bounds and a ``kept`` flag to each document.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line of the text, and
    ``n_repeat_words`` counts words covered by 5-grams that occur more than once in the text.
    ``kept`` is true if ``base_failed`` is false and ``perplexity`` is between ``min_perplexity``
    and ``max_perplexity``, where those exist. Perplexity is per word, counting the end of the text
    as one. Only words with a letter or digit count, so menu or table separators cannot lower it.

    Unless ``model`` is given, one is trained on the documents grouped by ``lang``, with null as its
    own group. Null and empty texts have no words and fail the base rules. The package's rules on
    ids and duplicate rows apply, except that every row is used to train the model.
    """
    n_words = col("n_words")
    perplexity = col("perplexity")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    in_bounds = perplexity.between(col("min_perplexity"), col("max_perplexity"))
    with workspace(docs.sparkSession) as work:
        model = model or train_language_model(docs, work)
        metrics = _compute_document_metrics(docs, model, work, max_broadcast_grams)
        metrics = work.store(metrics.withColumn("base_failed", base_failed))
        results = materialize(
            metrics.join(
                work.store(_compute_quartiles(metrics, rules)), "language", "left"
            )
            .withColumns(
                {"perplexity": exp("log_perplexity"), **_perplexity_bounds(rules)}
            )
            .withColumn("kept", ~col("base_failed") & coalesce(in_bounds, lit(True)))
            .drop("log_perplexity", "quartiles"),
            "quality",
        )

    def get_output_columns(result: Column) -> dict[str, Column]:
        return {name: result[name] for name in results.drop(*_SCORE_KEY).columns}

    return join_results(docs, results, get_output_columns, language=language_key())
