import os
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest

from fareledger.llm import queries
from fareledger.llm.line_dedup import dedup_lines
from fareledger.llm.prefix_doubling import build_suffix_array
from fareledger.sources.scratch import workspace
from tests.llm.support import (
    create_documents_df,
    deduplicate_and_sort_documents,
    records,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import get_physical_plan


def brute_force_line_dedup(rows, min_lines):
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort_documents(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        removed = set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            window = nonblank_indices[start : start + min_lines]
            content = tuple(lines[i] for i in window)
            removed.update(window if content in seen else ())
            seen.add(content)
        output_lines = []
        nonblank_set = set(nonblank_indices)
        should_remove = False
        for i, line in enumerate(lines):
            should_remove = i in removed if i in nonblank_set else should_remove
            output_lines += [] if should_remove else [line]
        num_runs = sum(
            is_removed
            for is_removed, _ in groupby(i in removed for i in nonblank_indices)
        )
        results[doc_id, text] = ("\n".join(output_lines), len(removed), num_runs)
    return results


@pytest.mark.parametrize("min_lines", [1, 2, 5])
def test_dedup_lines_matches_brute_force(spark, min_lines):
    rng = Random(min_lines)
    source_lines = [f"line {rng.randrange(40)}" for _ in range(60)]

    def generate_document(doc_id):
        lines = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(len(source_lines))
            lines += source_lines[start : start + rng.choice([1, 2, 3, 6, 25])]
            lines += rng.choice(
                [[], [f"own {doc_id}"], [""], [" \t", ""], ["again"] * 7]
            )
        return rng.choice(["", "", "\n"]) + "\n".join(lines)

    long_text = "\n".join(f"row {i}" for i in [*range(30_000), *range(100, 140)])
    rows = with_edge_case_rows(
        [
            *map(generate_document, range(80)),
            "\n".join(source_lines),
            "\n".join(source_lines),
            long_text,
        ]
    )
    expected = brute_force_line_dedup(rows, min_lines)
    deduplicated_df = dedup_lines(create_documents_df(spark, rows), min_lines)
    assert "Python" not in get_physical_plan(deduplicated_df)
    actual = records(deduplicated_df)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert (row["kept_text"] is None) == (row["text"] is None)
        result = (row["kept_text"] or "", row["n_removed_lines"], row["n_removed_runs"])
        assert result == expected[row["doc_id"], row["text"] or ""]


def test_query_removes_single_line_duplicates(spark, tmp_path):
    texts = ["a\nshared\nb", "c\nshared\nd", "alone", "alone", "twice\ne\ntwice"]
    folder = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert sorted(queries.line_dedup(spark, folder).collect()) == [
        (0, 0, 0, "a\nshared\nb"),
        (1, 1, 1, "c\nd"),
        (2, 0, 0, "alone"),
        (3, 1, 1, ""),
        (4, 1, 1, "twice\ne"),
    ]


def test_suffix_array_and_lcp_match_naive_sort(spark, split_keys):
    rng = Random(0)
    sequences = [rng.choices([7, 8], k=rng.randint(1, 14)) for _ in range(30)] + [
        [7] * 13
    ]
    rows = [
        (sequence_id, position, len(symbols) - position, symbol)
        for sequence_id, symbols in enumerate(sequences)
        for position, symbol in enumerate(symbols)
    ]
    symbols_df = spark.createDataFrame(
        rows, "sequence long, position int, remaining int, rank long"
    )
    with workspace(spark) as scratch:
        suffixes_df, lcp_df = build_suffix_array(
            symbols_df, scratch, doublings_per_pass=1
        )
        ranked = {
            (r.rank, tuple(sequences[r.sequence][r.position :]))
            for r in suffixes_df.collect()
        }
        lcp = [row.lcp for row in lcp_df.orderBy("rank").collect()]
    sorted_suffixes = [suffix for _, suffix in sorted(ranked)]
    assert sorted_suffixes == sorted(
        {tuple(s[i:]) for s in sequences for i in range(len(s))}
    )
    assert lcp == [0] + [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted_suffixes)
    ]
