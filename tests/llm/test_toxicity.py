"""These tests use nonsense words as placeholders for insults."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from fareledger.llm.corpus import sample_by_hash
from fareledger.llm.toxicity import (
    TrainingConfig,
    fit_ftrl,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    create_documents_df,
    records,
    table,
    with_edge_case_rows,
    generate_words,
)


def generate_labelled_text(rng):
    """Return a (text, label) pair. Positive examples contain a toxic unigram, bigram or skip-gram."""
    words = generate_words(rng, 30)
    is_toxic = rng.random() < 0.3
    toxic_phrases = ["GRONK!", "utter blarp", f"you {rng.choice(words)} snerd"]
    benign_phrases = ["blarp utter", "snerd you", "utter", "you"]
    words.insert(
        rng.randrange(30), rng.choice(toxic_phrases if is_toxic else benign_phrases)
    )
    return " ".join(words), int(is_toxic)


def test_sparse_model_classifies_held_out_texts(spark):
    rng = Random(0)
    texts, labels = zip(
        *(generate_labelled_text(rng) for _ in range(2_500)), strict=True
    )
    rows = with_edge_case_rows(
        [*texts, " ".join(generate_words(rng, 20_000)) + " gronk"]
    )
    label_rows = [(i, None, labels[i]) for i in range(2_000)] + [
        (None, 1, 1),
        (5, 1, None),
        (6, 1, 0),
    ]
    docs = create_documents_df(spark, rows)
    model = train_toxicity(
        docs, table(spark, "labels", label_rows), TrainingConfig(shard_bytes=300_000)
    )
    actual = records(score_toxicity(docs, model))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert all(row["score"] < 0.5 for row in actual if not row["text"])
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert (
        np.mean([(scores[i] >= 0.5) == labels[i] for i in range(2_000, 2_500)]) > 0.98
    )
    assert len(model.weights) < 200


def train_and_predict_toxicity(spark, examples, texts):
    """Train a model on (text, label) pairs and predict whether each of ``texts`` is toxic."""
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = table(
        spark,
        "labels",
        [(doc_id, None, label) for doc_id, (_, label) in enumerate(examples)],
    )
    return (train_toxicity(docs, labels_df).scores(pa.array(texts)) >= 0.5).tolist()


def test_learns_rare_insults_in_long_texts_without_flagging_benign_usage(spark):
    rng = Random(0)
    insults = [f"gronk{i}" for i in range(20)]

    def pad_phrase(phrase):
        return " ".join([*generate_words(rng, 150), phrase, *generate_words(rng, 150)])

    toxic_phrases = [*insults * 7, *["blarp"] * 40]
    benign_phrases = ["", "", "", "blarp pudding"] * 150
    examples = [
        (pad_phrase(phrase), int(phrase in toxic_phrases))
        for phrase in toxic_phrases + benign_phrases
    ]
    assert (
        np.mean(
            train_and_predict_toxicity(
                spark, examples, list(map(pad_phrase, toxic_phrases))
            )
        )
        > 0.95
    )
    assert (
        np.mean(
            train_and_predict_toxicity(
                spark, examples, list(map(pad_phrase, benign_phrases))
            )
        )
        < 0.01
    )


def test_learns_rare_insults_regardless_of_shard_distribution(spark):
    rng, n_shards = Random(0), 6
    shard_assignments = (
        spark.range(1_200).select("id", pmod(F.hash("id"), lit(n_shards))).collect()
    )
    insult_by_id = {}
    for shard in range(n_shards):
        insults = ["blarp"] * 15 + ["gronk"] * 2 + ["snerd"] * (12 if shard == 0 else 0)
        insult_by_id |= zip(
            (doc_id for doc_id, doc_shard in shard_assignments if doc_shard == shard),
            insults,
        )
    rows = [
        (doc_id, " ".join([*generate_words(rng, 30), insult_by_id.get(doc_id, "")]))
        for doc_id, _ in shard_assignments
    ]
    labels_df = table(
        spark,
        "labels",
        [(doc_id, None, int(doc_id in insult_by_id)) for doc_id, _ in rows],
    )
    total_bytes = sum(len(text.encode()) + 1 for _, text in rows)
    config = TrainingConfig(shard_bytes=math.ceil(total_bytes / n_shards))
    model = train_toxicity(create_documents_df(spark, rows), labels_df, config)
    scores = model.scores(pa.array(["gronk", "snerd", "harmless"]))
    assert (scores >= 0.5).tolist() == [True, True, False]


@pytest.mark.parametrize("mark", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(spark, mark):
    examples = [
        (text, mark) for text in [None, "", "some words", "some more words"] * 5
    ]
    assert (
        train_and_predict_toxicity(spark, examples, ["", "some words", "unseen"])
        == [bool(mark)] * 3
    )


def test_ftrl_updates_match_published_algorithm():
    rng = Random(0)
    config = TrainingConfig(passes=3, alpha=0.5, l1=0.8, l2=0.3)
    examples = [np.array(rng.sample(range(12), 4)) for _ in range(60)]
    labels = [int(0 in example) for example in examples]
    z = [0.0] * 12
    n = [0.0] * 12
    x = np.linspace(-1, 2, 12)

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded_z / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for example, label in [*zip(examples, labels, strict=True)] * config.passes:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in example))) - label
        )
        for i in example:
            gradient = error * x[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2
    assert fit_ftrl(examples, labels, x, config) == pytest.approx(
        list(map(compute_weight, range(12)))
    )


@pytest.mark.parametrize("size", [0, 30, 5_000])
def test_sample_by_hash_selects_rows_with_lowest_hashes(spark, size):
    df, row_hash = spark.range(size), xxhash64("id")
    assert sample_by_hash(df, row_hash, 100).collect() == df.orderBy(row_hash).take(100)
