"""Test the queries and pipeline on the sample corpus, and every operator on edge-case tables."""

import zlib
from hashlib import sha256
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from fareledger.llm import queries, queries_sql
from fareledger.llm.chunk_dedup import dedup_chunks
from fareledger.llm.decontamination import find_contamination
from fareledger.llm.jaccard_join import group_near_duplicates
from fareledger.llm.line_dedup import dedup_lines
from fareledger.llm.pieces import decode_pieces, encode_pieces
from fareledger.llm.pii import redact_pii, train_pii_model
from fareledger.llm.pii_candidates import RULE_BASED_KINDS
from fareledger.llm.pii_examples import generate_synthetic_examples
from fareledger.llm.quality import judge_quality
from fareledger.llm.queries import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from fareledger.llm.suffix_dedup import dedup_suffixes
from fareledger.llm.token_counts import count_tokens
from fareledger.llm.toxicity import score_toxicity, train_toxicity
from fareledger.sources.scratch import materialize
from tests.llm.support import create_documents_df, generate_text, records, write_corpus
from tests.llm.test_pii import find_pii_with_reference_patterns
from tests.llm.test_suffix_dedup import (
    brute_force_suffix_dedup as remove_by_brute_force,
)

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = [
    "id",
    "text_hash",
    "row",
    "key",
    "start",
    "words",
    "rank",
    "count",
    "a.b",
    "label",
]

# Operators, keyed by one of the columns they add.
OPERATORS = {
    "n_removed_lines": dedup_lines,
    "kept": judge_quality,
    "token_ids": lambda docs: encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE)
    ),
    "removed_spans": dedup_suffixes,
    "kept_text": dedup_chunks,
    "pii_spans": lambda docs: redact_pii(
        docs, train_pii_model(generate_synthetic_examples(docs, 300))
    ),
    "n_tokens": lambda docs: count_tokens(docs, resolve_tokenizer_path(BYTE_BPE_FILE)),
    "n_hit": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "score": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.withColumn("toxic", lit(0)))
    ),
    "component_id": group_near_duplicates,
}


def with_extra_columns(docs, *names):
    return docs.select(
        "*", *(lit("extra").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *names))
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_handle_extra_columns_and_empty_tables(spark, added):
    docs = with_extra_columns(
        create_documents_df(spark, [(1, "some text"), (None, None)]), added
    )
    result_df, empty_df = (
        OPERATORS[added](df) for df in (docs, materialize(docs.limit(0), "empty"))
    )
    assert result_df.columns.count(added) == 1
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
    actual = records(result_df)
    assert len(actual) == 2
    for row in actual:
        assert row[added] != "extra" and all(
            row[name] == "extra" for name in INTERNAL_COLUMN_NAMES
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, queries_sql.BASE_QUALITY_MEASURES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = (
        query(spark, sample_dir)
        .toArrow()
        .select(expected.column_names)
        .sort_by("doc_id")
    )
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_digest_columns_match_reference_implementations(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows = sorted((doc["doc_id"], doc["text"]) for doc in docs)
    expected_dedup = remove_by_brute_force(rows, 100)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    results = (
        sorted(query(spark, data_dir).collect())
        for query in (queries.suffix_dedup, queries.personal_data, queries.token_counts)
    )
    for (doc_id, text), dedup_row, pii_row, token_count_row in zip(
        rows, *results, strict=True
    ):
        n_bytes, (kept_bytes, n_removed, n_spans) = (
            len(text.encode()),
            expected_dedup[doc_id, text],
        )
        assert dedup_row == (
            doc_id,
            n_bytes,
            n_removed,
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )

        spans = find_pii_with_reference_patterns(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in RULE_BASED_KINDS)
        assert pii_row[:6] == (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert not spans or set(serialized_spans.split(",")) <= set(
            pii_row.spans.split(",")
        )

        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        assert token_count_row == (doc_id, n_bytes, n_tokens, n_tokens > 512)


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, sample_dir, tmp_path):
    docs, labels = (
        [
            tuple(row.values())
            for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "labels")
    )
    held_out_ids = {
        doc_id for doc_id, *_ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, quality, toxic ^ (doc_id in held_out_ids))
        for doc_id, quality, toxic in labels
    ]
    data_dirs = (
        sample_dir,
        write_corpus(tmp_path, documents=docs, labels=flipped_labels),
    )
    baseline_scores, flipped_scores = (
        sorted(queries.toxicity_scores(spark, path).collect()) for path in data_dirs
    )
    assert baseline_scores == flipped_scores
    assert {row.doc_id for row in baseline_scores if row.held_out} == held_out_ids
    predictions = {row.doc_id: row.predicted for row in baseline_scores}
    is_correct = [
        predictions[doc_id] == toxic
        for doc_id, _, toxic in labels
        if doc_id in held_out_ids
    ]
    assert sum(is_correct) > 0.9 * len(is_correct)


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(0)
    clean_texts = {
        doc_id: f"{generate_text(rng, 20)}\n{generate_text(rng, 20)}"
        for doc_id in range(200)
    }
    # "gronk" is a made-up insult.
    toxic_texts = {
        doc_id: f"{generate_text(rng, 20)} gronk {generate_text(rng, 20)}"
        for doc_id in range(200, 260)
    }
    long_text = generate_text(rng, 10_000).replace(" ", "x", 9_900)
    benchmark_text = generate_text(rng, 20)
    edge_cases = {
        300: clean_texts[0],
        301: f"own line\n{clean_texts[1]}",
        302: long_text,
        303: f"{long_text} more",
    }
    edge_cases |= {
        304: f"before {benchmark_text} after",
        305: "",
        306: None,
        None: "no id",
    }
    rows = [
        (doc_id, text, None, None, -1)
        for doc_id, text in {**clean_texts, **toxic_texts, **edge_cases}.items()
    ]
    labels = [(doc_id, None, int(doc_id in toxic_texts)) for doc_id in range(260)]
    rows.append(rows[5])
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = with_extra_columns(
        queries.table(spark, data_dir, "documents"), "score", "kept_text", "n_hit"
    )
    expected_dtypes, expected_ids = docs.dtypes, {row[0] for row in rows}
    removed_ids_by_stage = (toxic_texts, {300}, {303}, {304})
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir), "stage")
        expected_ids -= set(removed_ids)
        assert docs.dtypes == expected_dtypes
        assert {row["doc_id"] for row in records(docs)} == expected_ids
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    actual = records(
        decode_pieces(encoded_df, resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    expected = {
        doc_id: (text or "", -1) for doc_id, text, *_ in rows if doc_id in expected_ids
    } | {301: ("own line", 8)}
    assert len(actual) == len(expected)
    assert {
        row["doc_id"]: (row["decoded"], row["n_chars"]) for row in actual
    } == expected
    assert {row[name] for row in actual for name in ("score", "kept_text", "row")} == {
        "extra"
    }


def test_line_dedup_keeps_duplicate_line_only_in_first_document(spark, tmp_path):
    rng = Random(0)
    shared_line = generate_text(rng, 60)
    unique_lines = [(generate_text(rng, 80), generate_text(rng, 80)) for _ in range(3)]
    texts = [f"{before}\n{shared_line}\n{after}" for before, after in unique_lines] + [
        shared_line
    ]
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=rows)
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    actual = records(
        stage(spark, queries.table(spark, data_dir, "documents"), data_dir)
    )
    expected = [texts[0], *map("\n".join, unique_lines[1:])]
    assert sorted((row["doc_id"], row["text"], row["n_chars"]) for row in actual) == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert "token_ids" in result_df.columns and result_df.collect() == []
