import re
from collections import Counter
from random import Random

import pytest

from fareledger.llm.decontamination import MAX_BROADCAST_BYTES, find_contamination
from tests.llm.support import (
    create_documents_df,
    generate_text,
    records,
    table,
    with_edge_case_rows,
    generate_words,
)
from tests.support import get_physical_plan


def split(text):
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item, ngram_size = split(item), min(len(split(item)), 13)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(spark, split_keys, max_broadcast_bytes):
    rng = Random(0)
    passages = [
        generate_words(rng, size) for size in (2, 4, 5, 6, 12, 13, 14, 30, 30, 60, 20)
    ]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        (11, items[7][1]),
        (7, items[8][1]),
        items[9],
        (None, items[4][1]),
        (12, "ONE!"),
    ]
    items += [(13, None), (14, "?!"), (15, "la " * 20), (16, "ÇÖDÉ"), (17, "ünï")]

    def generate_document():
        passage = rng.choice(passages)
        start = rng.choice([0, 0, rng.randrange(len(passage))])
        excerpt = passage[start : start + rng.choice([12, 13, 14, 99])]
        excerpt = rng.choice([" ", ",\n", " - "]).join(excerpt)
        excerpt = rng.choice([excerpt, excerpt.title()])
        parts = [generate_text(rng, rng.choice([0, 3, 250])), excerpt]
        return " ".join(rng.sample(parts, 2) * rng.choice([1, 1, 2]))

    threshold_texts = [
        f"{items[5][1]}{' x' * num_filler_words}" for num_filler_words in (247, 248)
    ]
    long_text = generate_text(rng, 20_000) + f" {items[9][1]}" * 200
    rows = with_edge_case_rows(
        [
            *(generate_document() for _ in range(150)),
            *threshold_texts,
            "la " * 50,
            long_text,
        ]
    )
    contamination_df = find_contamination(
        create_documents_df(spark, rows),
        table(spark, "benchmark", items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert "Python" not in get_physical_plan(contamination_df)
    actual = records(contamination_df)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        result = tuple(
            row[name] for name in ("n_words", "n_hit", "item_ids", "contaminated")
        )
        assert result == brute_force_contamination(row["text"], items)
