"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All but the last return exactly the columns of ``docs``, including extra
columns of any name, and empty input produces empty output. Null ids, null texts and duplicate rows
are handled as documented in ``fareledger.llm``.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fareledger.llm.decontamination import find_contamination
from fareledger.llm.jaccard_join import drop_near_duplicates
from fareledger.llm.line_dedup import dedup_lines
from fareledger.llm.pieces import encode_pieces
from fareledger.llm.queries import (
    PIECE_MODEL_FILE,
    TOXICITY_THRESHOLD,
    table,
    resolve_tokenizer_path,
    load_training_labels,
)
from fareledger.llm.toxicity import score_toxicity, train_toxicity
from fareledger.session import build_session
from fareledger.sources.scratch import IterativeWorkspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns into ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Without labels, keep all rows."""
    model = train_toxicity(docs, load_training_labels(spark, sf_dir))
    return (
        score_toxicity(_pack_rows(docs), model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate sequences of one or more lines, keeping the first occurrence.

    Documents left blank are dropped, and ``n_chars`` is recomputed for shortened texts. Documents
    whose text was already null or empty are kept.
    """
    is_unchanged = col("n_removed_lines") == 0
    text = col("kept_text")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length(text))
        row = row.withField("n_chars", n_chars)
    cleaned = dedup_lines(_pack_rows(docs)).filter(is_unchanged | text.rlike(r"\S"))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Documents without words never match and are kept, apart from exact duplicate rows.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages.

    Documents without words are kept.
    """
    flagged = find_contamination(_pack_rows(docs), table(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ids and check columns. Null or empty text has no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE)).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run and materialize each stage, and return the token ids of the remaining documents."""
    docs = table(spark, sf_dir, "documents")
    workspace = IterativeWorkspace(spark)
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
