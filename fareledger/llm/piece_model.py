"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` library components."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from fareledger.llm.character_map import CharacterMap

SPACE_MARKER = "▁"

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_UNIGRAM, _BPE = 1, 2
_BYTE_PIECE_CHARACTERS = "<>x0123456789ABCDEF"

# Append this to a model file to override its normalizer spec with a no-op.
NO_NORMALIZATION_SPEC = bytes(
    [_NORMALIZER << 3 | 2, 6, _CHARACTER_MAP << 3 | 2, 0]
    + [_DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
)


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field numbers and raw values of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_parse_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding options of a model file. ``pieces`` is indexed by token id."""

    pieces: tuple[Piece, ...]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> Self:
        """Parse a unigram or BPE model, rejecting options that cannot be reproduced exactly."""
        fields = list(_parse_fields(model_proto))
        pieces = tuple(
            _parse_piece(value) for number, value in fields if number == _PIECES
        )
        trainer, normalizer, denormalizer = (
            dict(
                _parse_fields(
                    b"".join(value for number, value in fields if number == spec)
                )
            )
            for spec in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        options = {
            "a word or character algorithm": algorithm not in (_UNIGRAM, _BPE),
            "the marker as a suffix": trainer.get(_MARKER_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, 1),
            "a denormalizer": denormalizer.get(_CHARACTER_MAP),
            "unused pieces": any(piece.kind == PieceType.UNUSED for piece in pieces),
        }
        if unsupported := [option for option, used in options.items() if used]:
            raise ValueError(
                f"Models with {' and '.join(unsupported)} are not supported."
            )
        return cls(
            pieces,
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        )

    @property
    def words_are_independent(self) -> bool:
        """True if no piece spans a word and the whitespace that follows it."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def normalizer(self) -> list[Callable[[str], str]]:
        """Return the normalization steps, if any, that map characters and remove extra spaces."""
        steps = [CharacterMap(self.character_map)] if self.character_map else []
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " ").normalize_str)
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""
                ).normalize_str
            )
        return steps

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text, using the space marker, scores and byte fallback.

        User-defined pieces are extracted first, with leftmost-longest matching.
        """
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        if user_pieces := [
            text for text, _, kind in self.pieces if kind == PieceType.USER_DEFINED
        ]:
            tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
            tokenizer.add_tokens(user_pieces)
        steps = [pre_tokenizers.Metaspace(SPACE_MARKER, "never", split=False)]
        if self.is_unigram and self.byte_fallback:
            # Literal text such as "<0x41>" with unknown characters must not match a byte piece.
            unknown_chars = set(_BYTE_PIECE_CHARACTERS) - {
                piece.text for piece in self.pieces
            }
            steps += [
                pre_tokenizers.Split(char, "isolated") for char in sorted(unknown_chars)
            ]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each token id."""
        special = {PieceType.UNKNOWN: self.unknown_surface, PieceType.CONTROL: b""}
        return [
            (
                bytes([int(text[1:-1], 16)])
                if kind == PieceType.BYTE
                else special.get(kind, text.replace(SPACE_MARKER, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def _names(self) -> list[str]:
        """Return the token strings, with a space prepended to unknown and control pieces.

        The model never receives a raw space, so input text cannot match these special tokens.
        """
        special_types = (PieceType.UNKNOWN, PieceType.CONTROL)
        return [
            f" {text}" if kind in special_types else text
            for text, _, kind in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        min_score = min(
            score for _, score, kind in self.pieces if kind == PieceType.NORMAL
        )
        # Lower than the score of any segmentation of a byte piece's six-character name.
        penalty = 7 * min(min_score, -1)
        scores = [
            score if kind == PieceType.NORMAL else penalty
            for _, score, kind in self.pieces
        ]
        vocabulary = list(zip(self._names(), scores, strict=True))
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, ranking each merge by the score of the piece it produces.

        SentencePiece breaks ties from the left; ranking the longer left part first is equivalent.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        ranked_merges = sorted(
            (-score, -pos, text[:pos], text[pos:])
            for text, score in scores.items()
            for pos in range(1, len(text))
            if text[:pos] in scores and text[pos:] in scores
        )
        tokens = self._names()
        return models.BPE(
            {token: piece_id for piece_id, token in enumerate(tokens)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
