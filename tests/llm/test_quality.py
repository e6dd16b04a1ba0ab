import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, shiftright

from fareledger.llm import kneser_ney
from fareledger.llm.quality import METRICS, judge_quality
from fareledger.sources.scratch import workspace
from tests.llm.support import (
    create_documents_df,
    generate_text,
    records,
    with_edge_case_rows,
)

NGRAM_ORDER = 5


def get_ngrams(text):
    padded = b"\xfe" * (NGRAM_ORDER - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


def fit_reference_kneser_ney(texts):
    """Return an n-gram probability function for interpolated modified Kneser-Ney with singletons pruned."""
    counts = {
        NGRAM_ORDER: Counter(ngram for text in texts for ngram in get_ngrams(text))
    }
    for n in range(NGRAM_ORDER - 1, 0, -1):
        counts[n] = Counter()
        for ngram, count in counts[n + 1].items():
            counts[n][ngram[1:]] += count if ngram[1] == 0xFE else 1
    occurrences = Counter(
        ngram[n:]
        for ngram in counts[NGRAM_ORDER].elements()
        for n in range(NGRAM_ORDER)
    )
    ngram_discounts = Counter()
    context_totals = Counter()
    backoff_mass = Counter()
    for order_counts in counts.values():
        count_of_counts = Counter(order_counts.values())
        discounts = {}
        for k in (1, 2, 3):
            scale = count_of_counts[1] and count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2]
            )
            estimate = (
                count_of_counts[k]
                and k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
            )
            discounts[k] = estimate if 0 < estimate < k else k / 2
        for ngram, count in order_counts.items():
            ngram_discounts[ngram] = (
                discounts[min(count, 3)] if occurrences[ngram] > 1 else 1
            )
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += ngram_discounts[ngram]

    def probability(ngram):
        if not ngram:
            return 1 / 256
        discounted_count = counts[len(ngram)][ngram] - ngram_discounts[ngram]
        return (
            discounted_count + backoff_mass[ngram[:-1]] * probability(ngram[1:])
        ) / context_totals[ngram[:-1]]

    return probability


def compute_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - 4):
        starts_by_ngram[tuple(words[start : start + 5])].append(start)
    repeated_positions = {
        s + i
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for s in starts
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("max_broadcast_grams", [kneser_ney.MAX_BROADCAST_NGRAMS, 0])
def test_computes_metrics_perplexity_and_filter_flags(
    spark, monkeypatch, max_broadcast_grams
):
    monkeypatch.setattr(kneser_ney, "_ENTRIES_PER_SHARD", 1_000)
    rng = Random(0)
    normal_texts = [generate_text(rng, rng.randint(60, 200)) for _ in range(60)] + [
        generate_text(rng, 8_000)
    ]
    gibberish = " ".join("".join(rng.choices("qzxj#%&<7", k=6)) for _ in range(40))
    boilerplate = (
        "ALL RIGHTS RESERVED BY THE OWNER, WHO MAY CHANGE THIS NOTICE WITHOUT WARNING"
    )
    repetitive_text = "\n".join([generate_text(rng, 8)] * 3 + ["", " ", " "])
    menus = [" | ".join(generate_text(rng, 150).split()) for _ in range(5)]
    rows = with_edge_case_rows(
        [*normal_texts, *menus, gibberish, repetitive_text, *[boilerplate] * 8]
    )
    rows = [(*row, "xx") for row in rows] + [
        (900, gibberish, None),
        (0, normal_texts[0], "rare"),
    ]
    quality_df = judge_quality(
        create_documents_df(spark, rows), max_broadcast_grams=max_broadcast_grams
    )
    actual = records(quality_df)
    assert Counter(
        (row["doc_id"], row["text"], row["lang"]) for row in actual
    ) == Counter(rows)

    models = {
        lang: fit_reference_kneser_ney(
            [text for _, text, doc_lang in rows if doc_lang == lang]
        )
        for lang in ("xx", "rare", None)
    }
    for row in actual:
        log_p = sum(
            math.log(models[row["lang"]](ngram)) for ngram in get_ngrams(row["text"])
        )
        words = (row["text"] or "").encode().split()
        n_alnum_words = sum(any(map(str.isalnum, word.decode())) for word in words)
        assert row["perplexity"] == pytest.approx(
            math.exp(-log_p / (n_alnum_words + 1)), rel=1e-9
        )
        assert tuple(row[name] for name in METRICS) == compute_quality_metrics(
            row["text"] or ""
        )
        if row["text"] in normal_texts or row["lang"] is None:
            assert row["kept"]
        elif row["text"] in (gibberish, boilerplate, *menus):
            assert not row["kept"] and not row["base_failed"]
            assert (row["perplexity"] < row["min_perplexity"]) == (
                row["text"] == boilerplate
            )
        elif row["text"] in (repetitive_text, "", None):
            assert row["base_failed"] and not row["kept"]


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    docs = create_documents_df(spark, [(1, generate_text(Random(0), 300), "xx")])
    contexts = [
        int.from_bytes(context) for context in (b"su", b"?u", b"??", b"\xfe\xfe")
    ]
    ngrams = [
        (lang, c * 256 + byte)
        for lang in ("xx", "yy")
        for c in contexts
        for byte in range(256)
    ]
    ngrams_df = spark.createDataFrame(ngrams, "lang string, gram long")
    with workspace(spark) as scratch:
        model = kneser_ney.train_language_model(docs, scratch, order=3)
        scored_df = model.log_probabilities(
            ngrams_df.withColumn("language", kneser_ney.language_key())
        )
        totals_df = scored_df.groupBy("language", shiftright("gram", 8)).agg(
            F.sum(exp("log_p"))
        )
        assert [row[-1] for row in totals_df.collect()] == pytest.approx([1] * 8)
