"""SentencePiece encoding and decoding built on the ``tokenizers`` library, with parity checks.

If no piece in the vocabulary crosses a word boundary, texts are split into words and each distinct
word is encoded once, in multithreaded batches. The ``sentencepiece`` library also normalizes every
text and encodes the same words, so the parity check covers every step for every byte at low cost.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from fareledger.llm.arrays import MemoCache, RaggedArray, concat_ranges, split_texts
from fareledger.llm.corpus import valid_utf8_text
from fareledger.llm.piece_model import (
    SPACE_MARKER,
    NO_NORMALIZATION_SPEC,
    PieceType,
    PieceModel,
)
from fareledger.llm.tasks import Columns, with_computed_columns

_ENCODED_WORD_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "differs": pa.bool_()})
_WORDS_PER_CALL = 10_000
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass
class PieceCodec:
    """Codec for Arrow arrays. Only the model file is broadcast; workers rebuild the rest lazily."""

    model_file: bytes = field(repr=False)
    threads: int = 1

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self.model_file)

    @cached_property
    def _normalizer(self) -> list[Callable[[str], str]]:
        return self._model.normalizer()

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_file)

    @cached_property
    def _cuts_words(self) -> bool:
        return self._model.words_are_independent

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface forms of all token ids, followed by their variants for the start of a text."""
        model = self._model
        surfaces = model.surfaces()
        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        text_types = (PieceType.NORMAL, PieceType.USER_DEFINED)
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_prefix and piece.kind in text_types
                else surface
            )
            for surface, piece in zip(surfaces, model.pieces, strict=True)
        ]
        return pa.array(surfaces + leading_surfaces, pa.large_binary())

    @cached_property
    def _encode_words(self) -> MemoCache:
        # tokenizers reads its thread pool size from the environment on first use in a process.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        tokenizer = self._model.tokenizer()
        reference = SentencePieceProcessor(
            model_proto=self.model_file + NO_NORMALIZATION_SPEC
        )

        def encode(words: list[str]) -> pa.Array:
            encoded = []
            for batch in map(list, batched(words, _WORDS_PER_CALL)):
                actual = (
                    e.ids
                    for e in tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )
                expected = reference.encode(batch, num_threads=self.threads)
                encoded += [
                    (ids, ids != ref) for ids, ref in zip(actual, expected, strict=True)
                ]
            return pa.array(encoded, _ENCODED_WORD_TYPE)

        return MemoCache(encode)

    def _normalize(self, texts: pa.Array) -> pa.Array:
        normalized = texts
        for step in self._normalizer:
            normalized = pa.array(map(step, normalized.to_pylist()), texts.type)
        if not self._model.dummy_prefix:
            return normalized
        is_empty = pc.equal(normalized if self._model.squeeze_spaces else texts, "")
        return pc.if_else(
            is_empty, normalized, pc.binary_replace_slice(normalized, 0, 0, " ")
        )

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's token ids and whether every step matches ``sentencepiece``."""
        normalized = self._normalize(texts)
        ids, ids_match = self._encode_normalized(RaggedArray.of_texts(normalized))
        texts_match = [
            actual.replace(" ", SPACE_MARKER) == self._original.normalize(text)
            for text, actual in zip(
                texts.to_pylist(), normalized.to_pylist(), strict=True
            )
        ]
        return ids, ids_match & np.array(texts_match, bool)

    def _encode_normalized(
        self, normalized: RaggedArray
    ) -> tuple[RaggedArray, np.ndarray]:
        data = normalized.values
        is_word_start = np.zeros(len(data), bool)
        if self._cuts_words:
            after_marker = (data[:-1] == 0x20) | (
                data[:-1] == SPACE_MARKER.encode()[-1]
            )
            is_word_start[1:] = (data[1:] == 0x20) & ~after_marker
        words, offsets = split_texts(normalized, is_word_start)
        encoded = self._encode_words(words)
        ids = RaggedArray.of_lists(encoded.field("ids"))
        mismatch = encoded.field("differs").to_numpy(zero_copy_only=False)
        return (
            RaggedArray(ids.values, ids.offsets[offsets]),
            RaggedArray(mismatch, offsets).sums(mismatch) == 0,
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        vocab_size = len(self._model.pieces)
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < vocab_size
        ):
            raise ValueError(f"Token ids must lie between 0 and {vocab_size - 1}.")
        # A text starts at its first visible (non-empty) piece. A standalone space marker does not
        # count if the model removes extra spaces.
        has_surface, has_leading_surface = (
            pc.binary_length(self._surfaces).to_numpy().reshape(2, vocab_size) > 0
        )
        is_visible = has_leading_surface if self._model.squeeze_spaces else has_surface
        visible = np.append(np.flatnonzero(is_visible[ids.values]), len(ids.values))
        starts = ids.offsets[:-1]
        n_leading = np.minimum(
            visible[np.searchsorted(visible, starts)] + 1 - starts, ids.lengths
        )
        surface_idx = ids.values.copy()
        surface_idx[
            np.repeat(starts, n_leading) + concat_ranges(n_leading)
        ] += vocab_size
        surfaces = RaggedArray.of_texts(self._surfaces.take(surface_idx))
        texts = RaggedArray(
            surfaces.values, surfaces.offsets[ids.offsets]
        ).to_binaries()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
            )


def _broadcast_codec(df: DataFrame, model_path: str, threads: int) -> Broadcast:
    model_proto = Path(model_path).read_bytes()
    PieceModel.parse(
        model_proto
    )  # Fail fast on an unsupported model, before any task starts.
    return df.sparkSession.sparkContext.broadcast(PieceCodec(model_proto, threads))


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` (without BOS or EOS tokens) and two validation columns.

    ``parity`` is true if the ``sentencepiece`` library produces the same normalized text and ids.
    ``round_trip`` is true if the ids decode back to the input; it is false where the model itself
    is lossy, e.g. for a literal U+2581. Null and empty texts produce no ids and pass both checks.
    Rows are encoded independently of each other and of their document ids, using ``threads``
    threads per task and no shuffle.
    """
    codec = _broadcast_codec(docs, model_path, threads)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids, parity = codec.value.encode(batch["text"])
        return {
            "token_ids": ids.to_lists(),
            "n_tokens": ids.lengths,
            "parity": parity,
            "round_trip": pc.equal(codec.value.decode(ids), batch["text"]),
        }

    schema = "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return with_computed_columns(docs, encode, schema, text=valid_utf8_text())


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column.

    Null ids and control ids are skipped, and a null or empty list decodes to an empty string. Each
    byte piece outside a valid UTF-8 sequence becomes U+FFFD. Out-of-range ids raise an error.
    """
    codec = _broadcast_codec(df, model_path, threads=1)
    return with_computed_columns(
        df,
        lambda batch: {
            "decoded": codec.value.decode(RaggedArray.of_lists(batch["ids"]))
        },
        "decoded string",
        ids=array_compact(col("token_ids").cast("array<int>")),
    )
