import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from fareledger.llm import jaccard_join
from fareledger.llm.arrays import RaggedArray, mix64, lengths_to_offsets
from fareledger.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from fareledger.llm.pigeonhole import PartitionScheme, fold_sketches
from tests.llm.support import (
    create_documents_df,
    deduplicate_and_sort_documents,
    generate_text,
    records,
    with_edge_case_rows,
    generate_words,
)


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_jaccard_clusters(rows, width, percent):
    docs = deduplicate_and_sort_documents(rows)
    shingles, roots = [get_shingles(text, width) for _, text in docs], list(
        range(len(docs))
    )
    for a, b in combinations(range(len(docs)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return {
        doc: (len(shingles[i]), docs[roots[i]][0], roots.count(roots[i]))
        for i, doc in enumerate(docs)
    }


def generate_near_duplicate_texts(rng, sizes, num_variants):
    """Generate clusters of texts by small random edits, so many pairs are near the threshold."""
    texts = []
    for size in sizes:
        cluster = [generate_words(rng, size)]
        for _ in range(num_variants):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 1 + size // 40)):
                pos = rng.randint(0, len(variant))
                variant[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 80)])
def test_clusters_match_brute_force(spark, width, percent):
    rng = Random(percent)
    long_text = generate_text(rng, 30_000)
    texts = generate_near_duplicate_texts(
        rng, [1, 3, 8, 12, 20, 35, 60, 90, 150, 400], 30
    )
    rows = with_edge_case_rows(
        [*texts, long_text, long_text + " more", long_text.upper(), "ONE", "one\n"]
    )
    expected = brute_force_jaccard_clusters(rows, width, percent)
    actual = records(
        group_near_duplicates(
            create_documents_df(spark, rows), width, percent, tile_side=4
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        result = (row["n_shingles"], row["component_id"], row["component_size"])
        assert result == expected[row["doc_id"], row["text"] or ""]


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = with_edge_case_rows(
        generate_near_duplicate_texts(Random(2), [4, 9, 15, 30, 70, 200], 25)
    )
    docs, pairs = map(
        records,
        find_similar_pairs(create_documents_df(spark, rows), 2, 75, tile_side=4),
    )
    shingles = {row["set_digest"]: get_shingles(row["text"] or "", 2) for row in docs}
    assert len(docs) == len(rows) and shingles.pop(None) == set()
    expected = [
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    actual = [
        (
            *sorted([pair["left_digest"], pair["right_digest"]]),
            pair["n_common"],
            pair["n_union"],
        )
        for pair in pairs
    ]
    assert len(expected) > 300 and sorted(actual) == expected


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    rng = Random(0)
    pair_counts = []
    original_verify = jaccard_join._verified
    base_words = generate_words(rng, 200)
    cluster = [
        " ".join([*base_words[: i % 200], f"x{i}", *base_words[i % 200 :]])
        for i in range(600)
    ]
    rows = [(i + 5, text, "en") for i, text in enumerate(cluster)]
    rows += [
        (5, cluster[0], "de"),
        (1, "", "en"),
        (2, None, "en"),
        (3, "unlike any other", None),
    ]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    actual = (
        drop_near_duplicates(create_documents_df(spark, rows))
        .select("doc_id", "lang")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(1, "en"), (2, "en"), (3, None), (5, "de")]
    assert sum(pair_counts) < 10 * len(cluster)


@pytest.mark.parametrize("percent", [30, 80, 90, 99, 100])
def test_compatible_set_sizes_share_band_with_enough_segments(percent):
    scheme = PartitionScheme(percent)
    sizes = np.arange(1, 5_000)
    max_sizes = sizes * 100 // percent
    band, num_segments, required_segments = scheme.roles(sizes, guest=False)
    home = scheme.roles(max_sizes, guest=False)
    guest = scheme.roles(max_sizes, guest=True)
    assert (
        (home[0] == band) | (guest[0] == band) & (guest[2] >= required_segments)
    ).all()
    assert (num_segments >= required_segments).all()


def test_sketch_distance_is_lower_bound():
    sizes = np.array([10, 40, 45, 300, 330, 5_000])
    sets = RaggedArray(
        np.concatenate([mix64(np.arange(size)) for size in sizes]),
        lengths_to_offsets(sizes),
    )
    sketches = PartitionScheme(90).sketches(sets)
    bits = fold_sketches(sketches, sketches.lengths.min())
    for a, b in combinations(range(len(sizes)), 2):
        assert 0 < np.bitwise_count(bits[a] ^ bits[b]).sum() <= sizes[b] - sizes[a]
