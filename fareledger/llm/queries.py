"""Queries that run the corpus operators with production parameters on a folder of tables.

Each query takes ``(spark, folder)`` and reads all of ``<folder>/documents.parquet``; some also read
``labels`` or ``benchmark``. Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from fareledger.llm.chunk_dedup import dedup_chunks
from fareledger.llm.decontamination import find_contamination
from fareledger.llm.jaccard_join import group_near_duplicates
from fareledger.llm.line_dedup import dedup_lines
from fareledger.llm.pieces import encode_pieces
from fareledger.llm.pii import redact_pii, train_pii_model
from fareledger.llm.pii_candidates import RULE_BASED_KINDS
from fareledger.llm.pii_examples import generate_synthetic_examples
from fareledger.llm.quality import METRICS, judge_quality
from fareledger.llm.suffix_dedup import dedup_suffixes
from fareledger.llm.token_counts import count_tokens
from fareledger.llm.toxicity import score_toxicity, train_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file, in ``$TOKENIZER_DIR`` by default."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split; false for a null id."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return coalesce(bucket == 0, lit(False))


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels that are not held out for evaluation."""
    return table(spark, folder, "labels").filter(~is_held_out())


def _removal_summary() -> list[Column]:
    return [
        (octet_length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        col("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    ]


def _count_spans_of_kind(spans_column: str, kind: str) -> Column:
    return size(F.filter(spans_column, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans_column: str) -> Column:
    formatted = transform(
        spans_column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of one or more previously seen lines from each document."""
    cleaned = dedup_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "n_removed_runs", "kept_text")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the repetition rules and its language's perplexity bounds."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id",
        *METRICS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def piece_encoding(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids, with parity and round-trip checks."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = encode_pieces(table(spark, folder, "documents"), model_path)
    return encoded.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result for each document."""
    return dedup_suffixes(table(spark, folder, "documents")).select(
        "doc_id", *_removal_summary()
    )


def chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages made of previously seen content-defined chunks from each document."""
    cleaned = dedup_chunks(table(spark, folder, "documents"))
    return cleaned.select("doc_id", *_removal_summary(), "removed_spans", "kept_text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    docs = table(spark, folder, "documents")
    return redact_pii(docs, train_pii_model(generate_synthetic_examples(docs))).select(
        "doc_id",
        *(
            _count_spans_of_kind("sure_spans", kind).alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(_format_spans("sure_spans"), 256).alias("base_sha256"),
        _format_spans("pii_spans").alias("spans"),
    )


def token_counts(
    spark: SparkSession, folder: str, limit: int = 512, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents over the context limit."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    return count_tokens(table(spark, folder, "documents"), tokenizer_path).select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs, load_training_labels(spark, folder))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = table(spark, folder, "documents")
    return group_near_duplicates(docs, shingle_words=3, min_percent=90).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )
