"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two  spaces \t and\r\nbreaks\x0b\x0c ",
    "Ünï ÇÖDÉ ß İ ΣΑΣ 漢字かな 🙂🙂 é   　 x\u0085 y",
    "nul \x00 and \x1c\x1f ￿ ﻿ \U0010ffff",
    "it's 'd they'll 12,345.67 <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|><|endoftext|>b",
    " " * 41 + "indented" + " " * 17,
    "a" * 700,
]

_SYLLABLES = ["ka", "to", "mi", "ré", "sun", "lo", "ver", "ña", "be", "dit", "o", "sch"]


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def with_edge_case_rows(texts):
    """Return (doc_id, text) rows plus edge-case texts, a duplicate row and ID, and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (rows[1][0], rows[2][1]), (None, rows[1][1]), (None, None)]


def deduplicate_and_sort_documents(rows):
    """Return distinct documents sorted by doc_id (nulls last), then by signed text hash."""

    def sort_key(row):
        doc_id, text = row
        return doc_id is None, doc_id or 0, xxh64_intdigest(text.encode(), 42) ^ 2**63

    return sorted({(doc_id, text or "") for doc_id, text in rows}, key=sort_key)


def to_arrow_table(table_name, rows):
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, table_name, rows, partitions=3):
    """Create a DataFrame with the named table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(to_arrow_table(table_name, rows)).repartition(
        partitions
    )


def create_documents_df(spark, rows):
    return table(spark, "documents", rows)


def write_corpus(output_dir, **rows):
    """Write all corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def records(rows):
    return rows.toArrow().to_pylist()
