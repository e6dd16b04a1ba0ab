import os
import tracemalloc
from collections import Counter
from itertools import compress, groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareledger.llm.external import MemoryBudget, PriorityQueue
from fareledger.llm.induced_sorting import build_suffix_array
from fareledger.llm.suffix_dedup import ShardingConfig, dedup_suffixes
from tests.llm.support import (
    create_documents_df,
    deduplicate_and_sort_documents,
    generate_text,
    records,
    with_edge_case_rows,
)


def brute_force_suffix_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort_documents(rows):
        data = text.encode()
        keep_mask = [True] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                keep_mask[start : start + window] = [False] * window
            seen.add(data[start : start + window])
        n_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        results[doc_id, text] = (
            bytes(compress(data, keep_mask)),
            keep_mask.count(False),
            n_spans,
        )
    return results


def generate_overlapping_texts(rng):
    """Generate texts that mix overlapping excerpts of one source, random words and repeated words."""
    source = generate_text(rng, 400)

    def generate_fragment():
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([20, 90, 99, 100, 101, 160, 400])]
        repeated_words = (generate_text(rng, 1) + " ") * rng.randint(1, 60)
        return rng.choice([excerpt, excerpt, generate_text(rng, 12), repeated_words])

    return [
        "".join(generate_fragment() for _ in range(rng.randint(1, 6)))
        for _ in range(80)
    ]


@pytest.mark.parametrize(
    ("window", "how"),
    [
        (100, ShardingConfig()),
        (
            12,
            ShardingConfig(
                shard_bytes=60_000, max_variants=20, memory=MemoryBudget(8_192, 0)
            ),
        ),
    ],
    ids=["defaults", "spilling shards and crowded anchors"],
)
def test_suffix_dedup_matches_brute_force(spark, window, how):
    rng = Random(window)
    long_text = generate_text(rng, 20_000 if window == 100 else 2_000)
    halves = ["x" * 40 + "left half " * 2, "right half" * 2 + "y" * 40]
    rows = with_edge_case_rows(
        [
            *generate_overlapping_texts(rng),
            long_text + long_text[500:900],
            *halves,
            "".join(halves),
        ]
    )
    expected = brute_force_suffix_dedup(rows, window)
    actual = records(dedup_suffixes(create_documents_df(spark, rows), window, how))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        result = (row["kept_bytes"], row["n_removed"], len(row["removed_spans"]))
        assert result == expected[row["doc_id"], row["text"] or ""]


@settings(max_examples=80, deadline=None, derandomize=True)
@given(
    parts=st.lists(
        st.tuples(
            st.lists(st.integers(1, 4), min_size=1, max_size=9), st.integers(1, 9)
        ),
        min_size=1,
        max_size=5,
    ),
    max_lcp=st.sampled_from([3, 20, 255]),
    memory=st.sampled_from([MemoryBudget(8, 0), MemoryBudget(64, 0), MemoryBudget()]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, max_lcp, memory):
    text = [symbol for part, repeats in parts for symbol in part * repeats] + [0]
    suffix_array, lcp_array = build_suffix_array(
        np.array(text, np.int16), max_lcp, memory
    )
    expected = sorted(range(len(text) - 1), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert suffix_array.tolist() == expected
    assert lcp_array.tolist() == [min(length, max_lcp) for length in expected_lcp] + [0]


def test_builds_suffix_array_for_shard_larger_than_memory_budget():
    text = np.append(np.random.default_rng(0).integers(1, 5, 1_200_000), 0).astype(
        np.int16
    )
    tracemalloc.start()
    suffix_array, _ = build_suffix_array(text, 100, MemoryBudget(32_768, 32_768))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < suffix_array.nbytes
    prefixes = [text[start : start + 40].tolist() for start in suffix_array[::97]]
    assert prefixes == sorted(prefixes)


def test_priority_queue_preserves_order_across_spills():
    queue = PriorityQueue(memory=100)
    keys = np.random.default_rng(0).permutation(3_000)
    popped = []
    for batch in np.split(keys, 60):
        queue.push(np.array([batch, -batch]))
    while (head := queue.smallest()).size:
        popped += head.T.tolist()
        queue.pop(head.shape[1])
    assert popped == [[key, -key] for key in range(3_000)]
