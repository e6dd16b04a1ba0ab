from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa

from fareledger.llm.arrays import RaggedArray
from fareledger.llm.chunk_dedup import (
    GEAR_TABLE,
    GEAR_SHIFT,
    ChunkingConfig,
    find_chunk_boundaries,
    dedup_chunks,
    compute_gear_hashes,
)
from tests.llm.support import (
    create_documents_df,
    deduplicate_and_sort_documents,
    generate_text,
    records,
    with_edge_case_rows,
)


def split_into_chunks(text):
    boundaries = find_chunk_boundaries(
        RaggedArray.of_texts(pa.array([text])), ChunkingConfig()
    )
    data = text.encode()
    return [data[start:end].decode() for start, end in pairwise(boundaries)]


def dedup_chunks_sequentially(rows):
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort_documents(rows):
        flagged = [
            (chunk in seen or bool(seen.add(chunk)), chunk)
            for chunk in split_into_chunks(text)
        ]
        runs = (
            (is_duplicate, "".join(c for _, c in run))
            for is_duplicate, run in groupby(flagged, lambda x: x[0])
        )
        results[doc_id, text] = "".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < 100
        )
    return results


def test_gear_hashes_match_bytewise_reference():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    rng = Random(0)
    for text in (
        generate_text(rng, 2_000),
        "".join(rng.choices("漢字かな交じり文", k=5_000)),
    ):
        before = split_into_chunks(text)
        after = split_into_chunks(f"{text[:500]}inserted{text[500:]}")
        assert "".join(before) == text and len(before) > 200
        assert len(set(after) - set(before)) <= 4


def test_removes_shifted_duplicate_passages_and_preserves_unique_text(spark):
    rng = Random(1)
    passages = [generate_text(rng, 51) for _ in range(100)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, 20)}"
        for passage in passages * 2
    ]
    long_text = generate_text(rng, 20_000)
    rows = with_edge_case_rows(
        [*texts, long_text, f"new start {long_text}", texts[0], "echo " * 500]
    )
    actual = records(dedup_chunks(create_documents_df(spark, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    expected = dedup_chunks_sequentially(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["kept_text"] == expected[row["doc_id"], text]
        assert row["n_removed"] == len(text.encode()) - len(row["kept_bytes"])
        if row["doc_id"] in range(3, 200):
            assert (row["n_removed"] > 0) == (row["doc_id"] >= 100)
