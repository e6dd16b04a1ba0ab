"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Each feature has its own learning rate, and L1 regularization keeps nearly all
weights at exactly zero. Feature counting and selection run over the full training set. Shards are
then trained in parallel, and their weights are averaged, weighted by per-shard document frequency.

During training, features are scaled by their log-count ratio (Wang and Manning, "Baselines and
Bigrams", 2012), so a rare insult outweighs hundreds of neutral words after only a few examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    log,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from fareledger.llm.arrays import (
    RaggedArray,
    run_start_mask,
    combine_hashes,
    search_sorted_keys,
    sigmoid,
    hash_words,
)
from fareledger.llm.corpus import sample_by_hash, valid_utf8_text
from fareledger.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    with_computed_columns,
)
from fareledger.sources.scratch import Workspace, workspace

# Caps the model size for collect and broadcast. L1 normally leaves a few thousand nonzero weights.
MAX_WEIGHTS = 4_000_000

# Additive smoothing: pseudo-documents added to each feature's counts at the base toxicity rate.
_PRIOR_DOCUMENTS = 8

# Number of hash ranges per text shard used to partition feature counting.
_RANGES_PER_SHARD = 8

_CLASSES = ("toxic", "clean")
_BIAS, _ALL = -1, -2
_FEATURE_MASK = 2**32 - 1
_PREFILTER_MASK = 2**22 - 1


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimizer settings for training.

    Up to ``max_examples`` labelled documents are sampled by id hash and split into shards of about
    ``shard_bytes`` of text. Skip-grams skip at most ``max_skip`` words.

    A feature is selected if it occurs in at least ``min_documents`` toxic documents overall and
    raises the log-odds of toxicity by ``min_rise``, or in as many clean documents and lowers them
    by ``min_fall`` (e.g. a benign use of a profanity). Other features that occur in at least
    ``common_documents`` toxic documents may still matter in combination, so they are selected with
    a value of at least ``common_value``.

    ``alpha`` and ``beta`` control the learning rates; ``l1`` and ``l2`` control regularization.
    """

    max_examples: int = 60_000
    shard_bytes: int = 24 * 2**20
    max_skip: int = 2
    min_documents: int = 3
    min_rise: float = 1.0
    min_fall: float = 2.5
    common_documents: int = 30
    common_value: float = 0.25
    passes: int = 12
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0


def _extract_features(
    texts: pa.Array, max_skip: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and 32-bit feature hashes for unigrams, bigrams and then skip-grams."""
    lowercased = RaggedArray.of_texts(pc.utf8_lower(texts))
    data = lowercased.values
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    words = hash_words(lowercased, is_letter | is_digit | (data >= 0x80))
    rows = words.rows
    yield rows, words.values.astype(np.uint32)
    for distance in range(1, max_skip + 2):
        same_row = rows[:-distance] == rows[distance:]
        pairs = combine_hashes(
            words.values[:-distance] + np.uint64(distance), words.values[distance:]
        )
        yield rows[distance:][same_row], pairs[same_row].astype(np.uint32)


def _deduplicate_per_row(
    parts: list[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> RaggedArray:
    packed = np.sort(np.concatenate([rows << 32 | values for rows, values in parts]))
    packed = packed[run_start_mask(packed)]
    return RaggedArray.of_rows(
        (packed & _FEATURE_MASK).astype(np.uint32), packed >> 32, n_rows
    )


def fit_ftrl(
    examples: list[np.ndarray],
    labels: list[int],
    feature_values: np.ndarray,
    how: TrainingConfig,
) -> np.ndarray:
    """Fit one weight per feature with FTRL-Proximal.

    Each example lists its active feature indices. These take their ``feature_values`` entry, and
    all other features are 0.
    """
    z_sums = np.zeros(len(feature_values))
    squared_grad_sums = np.zeros(len(feature_values))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-how.l1, how.l1) - z) / (
            (how.beta + sqrt_n) / how.alpha + how.l2
        )

    for _ in range(how.passes):
        for active, label in zip(examples, labels, strict=True):
            z, n, x = z_sums[active], squared_grad_sums[active], feature_values[active]
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n)
            gradient = (sigmoid(weights @ x) - label) * x
            squared_grad_sums[active] = n = n + gradient**2
            z_sums[active] = z + gradient - (np.sqrt(n) - sqrt_n) / how.alpha * weights
    return compute_weights(z_sums, np.sqrt(squared_grad_sums))


def _hash_features(texts: pa.Array, max_skip: int) -> RaggedArray:
    return _deduplicate_per_row(list(_extract_features(texts, max_skip)), len(texts))


def _collect_class_features(
    max_skip: int, excuses: np.ndarray, n_ranges: int, batch: pa.RecordBatch
) -> Columns:
    """Group each class's feature hashes by hash range.

    Clean examples that contain any of the benign features in ``excuses`` are excluded.
    """
    hashed = _hash_features(batch["text"], max_skip)
    is_toxic = batch["label"].to_numpy() == 1
    has_benign_feature = hashed.sums(search_sorted_keys(excuses, hashed.values)[0]) > 0
    bounds = np.arange(n_ranges + 1) * (_FEATURE_MASK + 1) // n_ranges

    def bucketize(row_mask: np.ndarray) -> pa.Array:
        features = np.sort(hashed.values[np.repeat(row_mask, hashed.lengths)])
        return RaggedArray(
            features.view(np.int32), np.searchsorted(features, bounds)
        ).to_lists()

    return {
        "range": np.arange(n_ranges),
        "toxic": bucketize(is_toxic),
        "clean": bucketize(~is_toxic & ~has_benign_feature),
    }


def _find_frequent_features(sorted_hashes: np.ndarray, min_count: int) -> np.ndarray:
    shifted = sorted_hashes[min_count - 1 :]
    features = shifted[shifted == sorted_hashes[: len(shifted)]]
    return features[run_start_mask(features)]


def _count_features_in_range(min_documents: int, group: pa.Table) -> pa.Table:
    """Return per-class counts of features frequent in either class, with totals under ``_ALL``."""
    hashes_by_class = {
        label: np.sort(pc.list_flatten(group[label]).to_numpy().view(np.uint32))
        for label in _CLASSES
    }
    features = np.union1d(
        *(
            _find_frequent_features(hashes, min_documents)
            for hashes in hashes_by_class.values()
        )
    )
    columns = {"feature": np.append(features.astype(np.int64), _ALL)}
    for label, hashes in hashes_by_class.items():
        counts = np.searchsorted(hashes, features, "right") - np.searchsorted(
            hashes, features
        )
        columns[label] = np.append(counts, len(hashes))
    return pa.table(columns)


def _compute_log_count_ratios(
    examples_df: DataFrame,
    excuses: np.ndarray,
    n_ranges: int,
    work: Workspace,
    how: TrainingConfig,
) -> DataFrame:
    """Compute per-class document counts and the log-count ``ratio`` of each frequent feature."""
    class_features_df = map_slices(
        examples_df,
        partial(_collect_class_features, how.max_skip, excuses, n_ranges),
        "range int, toxic array<int>, clean array<int>",
    )
    is_total_row = col("feature") == _ALL
    counts_df, class_totals = work.store_measured(
        class_features_df.repartitionById(n_ranges, "range")
        .groupBy("range")
        .applyInArrow(
            lambda group: _count_features_in_range(how.min_documents, group),
            "feature long, toxic long, clean long",
        ),
        **{label: F.sum(when(is_total_row, col(label))) for label in _CLASSES},
    )
    smoothed_toxic, smoothed_clean = (
        col(label) * sum(class_totals.values()) / max(class_totals[label], 1)
        + _PRIOR_DOCUMENTS
        for label in _CLASSES
    )
    return counts_df.filter(~is_total_row).withColumn(
        "ratio", log(smoothed_toxic / smoothed_clean)
    )


def _select_features(
    examples_df: DataFrame, n_ranges: int, work: Workspace, how: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select features over the full training set and return their sorted hashes and their values.

    Clean examples that contain a *benign* feature, one that strongly indicates the clean class,
    are excluded from the counts of all other features.
    """

    def collect_ratios(
        excuses: np.ndarray, condition: Column
    ) -> tuple[np.ndarray, np.ndarray]:
        counts_df = _compute_log_count_ratios(examples_df, excuses, n_ranges, work, how)
        table = (
            counts_df.filter(condition)
            .select("feature", "ratio")
            .toArrow()
            .sort_by("feature")
        )
        return table["feature"].to_numpy().astype(np.uint32), table["ratio"].to_numpy()

    toxic_count = col("toxic")
    clean_count = col("clean")
    ratio = col("ratio")
    is_benign = (clean_count >= how.min_documents) & (-ratio >= how.min_fall)
    benign_features, benign_ratios = collect_ratios(np.empty(0, np.uint32), is_benign)
    is_informative = (ratio >= how.min_rise) | (toxic_count >= how.common_documents)
    toxic_features, toxic_ratios = collect_ratios(
        benign_features, (toxic_count >= how.min_documents) & is_informative
    )
    features, first_indices = np.unique(
        np.append(benign_features, toxic_features), return_index=True
    )
    return (
        features,
        np.append(-benign_ratios, toxic_ratios.clip(how.common_value))[first_indices],
    )


def _train_shard(
    how: TrainingConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train on one shard and yield the weight and document count of each selected feature in it."""
    selected_features, feature_values = shared.value
    examples, labels = [], []
    doc_counts = np.zeros(len(selected_features) + 1, np.int64)
    for batch in slice_batches(batches):
        hashed = _hash_features(batch["text"], how.max_skip)
        for row in range(len(hashed)):
            active = np.append(
                search_sorted_keys(selected_features, hashed[row])[1],
                len(selected_features),
            ).astype(np.int32)
            doc_counts[active] += 1
            examples.append(active)
        labels += batch["label"].to_pylist()
    feature_values = np.append(feature_values, 1.0)
    weights = feature_values * fit_ftrl(examples, labels, feature_values, how)
    features = np.append(selected_features.astype(np.int64), _BIAS)
    in_shard = doc_counts > 0
    yield {
        "feature": features[in_shard],
        "weight": weights[in_shard],
        "documents": doc_counts[in_shard],
    }


@dataclass
class ToxicityModel:
    """A sparse logistic regression model, with nonzero weights sorted by feature hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    max_skip: int

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter that rejects nearly all features absent from the model with one lookup each."""
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.features & _PREFILTER_MASK] = True
        return prefilter

    def scores(self, texts: pa.Array) -> np.ndarray:
        matches = []
        for rows, features in _extract_features(texts, self.max_skip):
            is_candidate = self._sieve[features & _PREFILTER_MASK]
            in_model, indices = search_sorted_keys(
                self.features, features[is_candidate]
            )
            matches.append((rows[is_candidate][in_model], indices))
        active = _deduplicate_per_row(matches, len(texts))
        return sigmoid(self.bias + active.sums(self.weights[active.values]))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` document ids and return one text and one label for each."""
    deduped_labels_df = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") != 0).cast("int")).alias("label"))
    )
    sampled_labels_df = sample_by_hash(
        deduped_labels_df, xxhash64("doc_id"), max_examples
    )
    return (
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, how: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on ``docs``, using the ``doc_id`` and ``toxic`` columns of ``labels``.

    Labels with a null id or value are ignored. An id with conflicting labels is treated as toxic,
    and an id with several texts uses the lexicographically greatest. With no training examples,
    the model scores every text as 0.
    """
    with workspace(docs.sparkSession) as work:
        examples_df, metrics = work.store_measured(
            _sample_training_examples(docs, labels, how.max_examples),
            rows=count("*"),
            bytes=F.sum(octet_length("text") + 1),
        )
        if not metrics["rows"]:
            return ToxicityModel(
                np.empty(0, np.uint32), np.empty(0), -math.inf, how.max_skip
            )
        n_shards = math.ceil(metrics["bytes"] / how.shard_bytes)
        selected_features = _select_features(
            examples_df, n_shards * _RANGES_PER_SHARD, work, how
        )
        sharded_df = examples_df.repartitionById(
            n_shards, pmod(F.hash("doc_id"), lit(n_shards))
        )
        shard_weights_df = map_partitions(
            sharded_df.sortWithinPartitions(xxhash64("doc_id")),
            partial(
                _train_shard,
                how,
                docs.sparkSession.sparkContext.broadcast(selected_features),
            ),
            "feature long, weight double, documents long",
        )
        weighted_mean = F.sum(col("weight") * col("documents")) / F.sum("documents")
        avg_weights_df = work.store(
            shard_weights_df.groupBy("feature")
            .agg(weighted_mean.alias("weight"))
            .filter((col("weight") != 0) | (col("feature") == _BIAS))
        )
        if avg_weights_df.count() > MAX_WEIGHTS:
            raise ValueError(
                f"The model has over {MAX_WEIGHTS} weights; raise the L1 penalty."
            )
        table = avg_weights_df.toArrow().sort_by("feature")
    features = table["feature"].to_numpy()
    weights = table["weight"].to_numpy()
    return ToxicityModel(
        features[1:].astype(np.uint32), weights[1:], weights[0], how.max_skip
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add the probability that each text is toxic, in one scan without a shuffle.

    The score depends only on the text, so ids, duplicate rows and other columns have no effect.
    Texts that are null, empty or contain no words are scored from the bias term alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda batch: {column: broadcast_model.value.scores(batch["text"])},
        f"`{column}` double",
        text=valid_utf8_text(),
    )
