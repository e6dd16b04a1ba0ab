"""Exact token counts for a byte-level BPE tokenizer, without encoding whole texts.

Most pre-tokens are vocabulary entries. An entry does not always encode to a single token, because
merges apply by rank and may split it differently, so the vocabulary is checked once up front.
Pre-tokens in the verified set count as one token; only the rest go through BPE merging.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fareledger.llm.arrays import MemoCache, RaggedArray, split_texts, is_space
from fareledger.llm.corpus import valid_utf8_text
from fareledger.llm.tasks import Columns, with_computed_columns


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token when used as a pre-token."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(text for text in vocabulary if len(model.tokenize(text)) == 1)


def _require_plain_byte_level(definition: dict) -> None:
    """Reject tokenizers for which whitespace after a word is not a guaranteed token boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    has_contextual_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\s", token["content"])
        for token in definition["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or has_contextual_tokens
    ):
        raise ValueError(
            "Counting needs a byte-level tokenizer without a normalizer, a prefix space "
            "or added tokens that depend on their surroundings."
        )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark whitespace that follows non-whitespace. No pre-token spans such a boundary.

    All non-ASCII whitespace has the UTF-8 lead byte 0xC2 or 0xE1 to 0xE3.
    """
    follows_non_space = np.zeros(len(data), bool)
    follows_non_space[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    follows_non_space[2:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    follows_non_space[3:] |= (data[:-3] == 0xE0) | (data[:-3] > 0xE3)
    return follows_non_space & is_space(data)


@dataclass
class TokenCounter:
    """Holds a tokenizer definition and its single-token strings. Size grows with the vocabulary."""

    definition: str
    whole: frozenset[str]

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``tokenizers`` JSON file and precompute its single-token strings."""
        definition = Path(path).read_text(encoding="utf-8")
        _require_plain_byte_level(json.loads(definition))
        return cls(
            definition, find_single_token_strings(Tokenizer.from_str(definition))
        )

    @cached_property
    def _count_pieces(self) -> MemoCache:
        tokenizer = Tokenizer.from_str(self.definition)
        single_tokens = self.whole
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split

        def count_piece_tokens(piece: str) -> int:
            parts = split_on_added_tokens(piece)
            n_tokens = len(parts) - 1
            for part in parts:
                for pre_token, _ in pre_tokenize(part):
                    n_tokens += (
                        1 if pre_token in single_tokens else len(tokenize(pre_token))
                    )
            return n_tokens

        return MemoCache(
            lambda pieces: pa.array(map(count_piece_tokens, pieces), pa.int32())
        )

    def count(self, batch: pa.RecordBatch) -> Columns:
        texts = RaggedArray.of_texts(batch["text"])
        pieces, offsets = split_texts(texts, _find_safe_boundaries(texts.values))
        counts = self._count_pieces(pieces).to_numpy()
        return {
            "n_bytes": texts.lengths,
            "n_tokens": RaggedArray(counts, offsets).sums(counts),
        }


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` for each text, in one scan without a shuffle.

    Counts match the tokenizer's output without BOS/EOS tokens, truncation or padding. A special
    token that appears literally in a text counts as one token. Null and empty texts get 0 in both
    columns. Rows are counted independently, so null ids and duplicate rows have no effect.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter.from_file(tokenizer_path)
    )
    return with_computed_columns(
        docs,
        lambda batch: broadcast_counter.value.count(batch),
        "n_bytes long, n_tokens long",
        text=valid_utf8_text(),
    )
