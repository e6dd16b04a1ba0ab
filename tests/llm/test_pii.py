"""All addresses, numbers, names and credentials in these tests are synthetic."""

import re
import time
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareledger.llm.arrays import sigmoid
from fareledger.llm.boosting import (
    fit_boosted_trees,
    fit_platt_scaling,
    predict_margins,
)
from fareledger.llm.pii import redact_pii, train_pii_model
from fareledger.llm.pii_candidates import candidates, sure_spans
from fareledger.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    create_documents_df,
    generate_text,
    records,
    with_edge_case_rows,
)

REDACTION_CASES = {
    "é 🙂 ana.b@mail.example.org\nor +1 (555) 010-0199.": "é 🙂 [EMAIL]\nor [PHONE].",
    "from 192.0.2.17 with 4111 1111 1111 1111": "from [IP] with [CARD]",
    "write to jo.doe [at] example [dot] com today": "write to [EMAIL] today",
    "call (555) 010-0199 now": "call [PHONE] now",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "Dear Jane Sample, born 1980-04-12": "Dear [NAME], born [BIRTH_DATE]",
    "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
}
FRAGMENTS = [
    *"@._-+ ()aé٣018",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0025.",
    "+49",
    "42424242",
]
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef01234567",
    "updated 1980-04-12 at 10:30:15",
    "order 4111111111111112 and 999.1.2.3",
    "Apache License, Version 2.0.",
]


def is_luhn_valid(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(map(int, "".join(map(str, doubled)))) % 10 == 0


def find_pii_with_reference_patterns(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(0)
    return create_documents_df(
        spark, [(doc_id, generate_text(rng, 50)) for doc_id in range(100)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_pii_model(generate_synthetic_examples(corpus))


@settings(max_examples=1_000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert list(sure_spans(text)) == find_pii_with_reference_patterns(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "1 ", "@a", "a@", "+1", "a:", "Aa ", "a-"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    for detector in (sure_spans, candidates):
        list(detector(unit * 100_000))
    assert time.process_time() - start < 5


def test_redacts_pii_by_format_and_context(spark, model):
    long_text = generate_text(Random(1), 20_000)
    expected = {**REDACTION_CASES, f"{long_text} a@b.example": f"{long_text} [EMAIL]"}
    rows = with_edge_case_rows([*expected, *NON_PII_TEXTS])
    actual = records(redact_pii(create_documents_df(spark, rows), model))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert row["redacted_text"] == expected.get(row["text"], row["text"])
        rule_based_spans = [tuple(span.values()) for span in row["sure_spans"]]
        assert rule_based_spans == find_pii_with_reference_patterns(row["text"] or "")
        assert all(span in row["pii_spans"] for span in row["sure_spans"])


def test_high_precision_and_recall_on_held_out_examples(corpus, model):
    redacted_rows = records(
        redact_pii(generate_synthetic_examples(corpus, 2_000, seed=1), model)
    )

    def get_char_positions(column):
        spans = (
            (i, span) for i, row in enumerate(redacted_rows) for span in row[column]
        )
        return {
            (i, offset)
            for i, span in spans
            for offset in range(span["start"], span["end"])
        }

    expected = get_char_positions("spans")
    predicted = get_char_positions("pii_spans")
    assert len(expected & predicted) > 0.95 * len(expected)
    assert len(expected & predicted) > 0.95 * len(predicted)


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (12_000, 3), np.uint8)
    true_probs = np.where((features[:, 0] > 1) ^ (features[:, 1] > 0), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    margins = predict_margins(
        fit_boosted_trees(features[:8_000], labels[:8_000], n_trees=5), features[8_000:]
    )
    slope, intercept = fit_platt_scaling(margins, labels[8_000:])
    assert (
        np.abs(sigmoid(slope * margins + intercept) - true_probs[8_000:]).mean() < 0.03
    )
