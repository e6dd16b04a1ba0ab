"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
always redacted. In addition, high-recall patterns generate overlapping candidates for ten kinds of
PII. The trees score each candidate by its format and context, and it is redacted if its calibrated
probability meets the threshold for its kind.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from fareledger.llm.arrays import lengths_to_offsets, sigmoid
from fareledger.llm.boosting import (
    Tree,
    fit_boosted_trees,
    fit_platt_scaling,
    predict_margins,
)
from fareledger.llm.corpus import sample_by_hash, valid_utf8_text
from fareledger.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    candidates,
    features,
    sure_spans,
)
from fareledger.llm.pii_examples import SPANS_TYPE
from fareledger.llm.tasks import Columns, map_slices, with_computed_columns
from fareledger.sources.scratch import materialized

_CANDIDATES_PER_CALL = 50_000


def _to_matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a decision threshold per PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.slope * predict_margins(self.trees, feature_matrix) + self.intercept
        )


def _extract_labelled_candidates(batch: pa.RecordBatch) -> Columns:
    columns = {"kind": [], "features": [], "label": [], "text_hash": []}
    for row in batch.to_pylist():
        true_spans = {Span(**span) for span in row["spans"] or () if span}
        for span in candidates(row["text"]):
            values = (
                span.kind,
                features(row["text"], span),
                span in true_spans,
                row["text_hash"],
            )
            for column, value in zip(columns.values(), values, strict=True):
                column.append(value)
    return columns


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target precision, or else 1.0."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return threshold
    return 1.0


def train_pii_model(
    annotated: DataFrame, max_candidates: int = 100_000, precision: float = 0.97
) -> PiiModel:
    """Train a model on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    At most ``max_candidates`` are sampled by hash. Candidates from a quarter of the texts are held
    out to calibrate the trees and tune each kind's threshold for the target ``precision``.
    """
    texts = annotated.select(
        valid_utf8_text().alias("text"), col("spans").cast(SPANS_TYPE)
    )
    schema = "kind string, features binary, label boolean, text_hash long"
    labelled_candidates = map_slices(
        texts.withColumn("text_hash", xxhash64("text")),
        _extract_labelled_candidates,
        schema,
    )
    with materialized(labelled_candidates) as stored:
        row_hash = xxhash64(*stored.columns)
        sample = sample_by_hash(stored, row_hash, max_candidates).toArrow()
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()
    held_out = sample["text_hash"].to_numpy() % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError("The annotated texts have too few candidates to learn from.")
    feature_matrix = _to_matrix(sample["features"].to_pylist())
    trees = fit_boosted_trees(feature_matrix[~held_out], labels[~held_out])
    margins, labels, kinds = (
        predict_margins(trees, feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def _find_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Return (row index, offset in the text, line) for each line that matches the prefilter."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    rows = pc.list_parent_indices(split).to_numpy()
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[:-1] - starts[np.searchsorted(rows, rows)]
    is_match = pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    matches = (
        rows[is_match].tolist(),
        offsets[is_match].tolist(),
        lines.filter(is_match).to_pylist(),
    )
    return zip(*matches, strict=True)


def _select_spans(
    text_length: int, rule_spans: list[Span], scored_spans: list[tuple[float, Span]]
) -> list[Span]:
    """Select all rule-based spans, then scored spans that add coverage, most probable first."""
    covered, selected = bytearray(text_length), []
    for index, span in enumerate(
        [*rule_spans, *(span for _, span in sorted(scored_spans, reverse=True))]
    ):
        if index < len(rule_spans) or 0 in covered[span.start : span.end]:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return _sort_spans(selected)


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span))


def _redact(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan(model: PiiModel, texts: pa.Array) -> Columns:
    rule_spans = defaultdict(list)
    scored_spans = defaultdict(list)

    def iter_candidates() -> Iterator[tuple[int, Span, bytes]]:
        for row, offset, line in _find_candidate_lines(texts):
            rule_spans[row] += [span.moved(offset) for span in sure_spans(line)]
            for span in candidates(line):
                yield row, span.moved(offset), features(line, span)

    for candidate_batch in batched(iter_candidates(), _CANDIDATES_PER_CALL):
        rows, spans, feature_vectors = zip(*candidate_batch, strict=True)
        probabilities = model.probabilities(_to_matrix(feature_vectors))
        for row, span, probability in zip(rows, spans, probabilities, strict=True):
            if probability >= model.thresholds[span.kind]:
                scored_spans[row].append((probability, span))

    columns = {name: [[]] * len(texts) for name in ("sure_spans", "pii_spans")}
    columns["redacted_text"] = [None] * len(texts)
    for row in rule_spans:
        text = texts[row].as_py()
        if spans := _select_spans(len(text), rule_spans[row], scored_spans[row]):
            columns["sure_spans"][row], columns["pii_spans"][row] = (
                _sort_spans(rule_spans[row]),
                spans,
            )
            columns["redacted_text"][row] = _redact(text, spans)
    return columns


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``, their rule-based subset ``sure_spans``, and ``redacted_text``.

    Each span has a kind, a start and an exclusive end, measured in code points. Spans are sorted in
    ``PII_KINDS`` order, then by start. Texts without PII, including null and empty ones, get empty
    lists and are unchanged. Rows are scanned independently, regardless of id, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scanned = with_computed_columns(
        docs,
        lambda batch: _scan(broadcast_model.value, batch["text"]),
        f"sure_spans {SPANS_TYPE}, pii_spans {SPANS_TYPE}, redacted_text string",
        text=valid_utf8_text(),
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))
