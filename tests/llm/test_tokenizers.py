"""Test token counts and SentencePiece IDs against the reference libraries."""

import struct
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer, models

from fareledger.llm.arrays import MemoCache
from fareledger.llm.piece_model import PieceModel
from fareledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from fareledger.llm.queries import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from fareledger.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    records,
    with_edge_case_rows,
)

FRAGMENTS = [" ", " ", "  ", "\n", "\t", " ", " ", "\u0085", "▁", "'s", "'", "a", "b"]
FRAGMENTS += [
    "ab",
    "the",
    "ing",
    "é",
    "я",
    "漢",
    "🙂",
    "7",
    ".",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
NORMALIZATION_CHARACTERS = (
    "aeＡﬁ①ｶﾞ \t\r\n\0\u0301\u0323\u1100\u1161\u11a8\u200b\u200d\u3000"
)
texts_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    min_size=1,
)
hypothesis_settings = settings(max_examples=150, deadline=None, derandomize=True)


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    return with_edge_case_rows(
        [generate_text(rng, size) for size in (5, 50, 500, 20_000)] + ["a▁b ▁ c"]
    )


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_pieces(pieces):
    return b"".join(
        field(
            1,
            field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )


def build_unigram_model(byte_fallback, squeeze_spaces):
    """Serialize a unigram model protobuf with a small synthetic vocabulary."""
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)]
    texts = ["▁", "a", "b", "ab", "▁a", "ba", "▁the", "t", "h", "e", "he", "ing", "é"]
    pieces += [(text, -1 - (i + 2) ** 0.37, 1) for i, text in enumerate(texts)]
    trainer_spec = bytes([0x18, 1, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([0x20, squeeze_spaces])
    return serialize_pieces(pieces) + field(2, trainer_spec) + field(3, normalizer_spec)


MODELS = ["bpe", "unigram with bytes", "unigram squeezing spaces"]
MODELS += ["bpe with user-defined pieces", "unigram with bytes and user-defined pieces"]


@pytest.fixture(scope="module", params=MODELS)
def codec_and_original(request):
    if "bpe" in request.param:
        model_proto = Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    else:
        model_proto = build_unigram_model(
            "bytes" in request.param, "spaces" in request.param
        )
    if "user-defined" in request.param:
        model_proto += serialize_pieces(
            (text, 0, 4) for text in ("<|endoftext|>", "\n", "▁\t")
        )
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def folding_codec_and_original():
    """Load the BPE model with SentencePiece's built-in NFKC map and extra whitespace removal."""
    model_proto = Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    model_proto += SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    model_proto += field(3, bytes([0x18, 1, 0x20, 1, 0x28, 1]))
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def counter_and_original():
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    return TokenCounter.from_file(path), Tokenizer.from_file(path)


@hypothesis_settings
@given(texts=texts_strategy)
def test_encode_and_decode_match_reference_library(codec_and_original, texts):
    codec, reference = codec_and_original
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == reference.encode(texts)
    assert parity.all()
    assert codec.decode(ids).to_pylist() == [
        reference.decode(reference.encode(t)) for t in texts
    ]


@hypothesis_settings
@given(texts=texts_strategy | st.lists(st.text(NORMALIZATION_CHARACTERS), min_size=1))
def test_nfkc_normalization_matches_reference_library(
    folding_codec_and_original, texts
):
    codec, reference = folding_codec_and_original
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == reference.encode(texts)
    assert parity.all()


@hypothesis_settings
@given(texts=texts_strategy)
def test_token_counts_match_reference_library(counter_and_original, texts):
    counter, reference = counter_and_original
    expected = [len(e) for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert (
        counter.count(pa.record_batch({"text": texts}))["n_tokens"].tolist() == expected
    )


def test_counts_tokens_for_every_row(spark, rows, counter_and_original):
    _, reference = counter_and_original
    actual = records(
        count_tokens(
            create_documents_df(spark, rows), resolve_tokenizer_path(BYTE_BPE_FILE)
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["n_bytes"] == len(text.encode())
        assert row["n_tokens"] == len(reference.encode(text, add_special_tokens=False))


def test_encode_decode_round_trip(spark, rows):
    path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    reference = SentencePieceProcessor(model_file=path)
    actual = records(
        decode_pieces(encode_pieces(create_documents_df(spark, rows), path), path)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["token_ids"] == reference.encode(text) and row["parity"]
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == text.replace("▁", " ")
        assert row["round_trip"] == ("▁" not in text)


def test_decode_skips_nulls_and_control_tokens_and_replaces_invalid_utf8(spark):
    path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    ids = [1, 261, 0, 3 + 0xC3, 3 + 0xA9, 3 + 0xC3, 262, 2]
    df = spark.createDataFrame(
        [(None,), ([],), ([None, *ids],)], "token_ids array<int>"
    )
    expected = ["", "", SentencePieceProcessor(model_file=path).decode(ids)]
    assert [row.decoded for row in decode_pieces(df, path).collect()] == expected


def test_parity_check_detects_model_mismatch(monkeypatch):
    monkeypatch.setattr(PieceModel, "_bpe", PieceModel._unigram)
    codec = PieceCodec(Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes())
    assert codec.encode(pa.array(["a", "internationalization"]))[1].tolist() == [
        True,
        False,
    ]


def test_parity_check_detects_normalizer_mismatch(monkeypatch):
    monkeypatch.setattr(PieceModel, "normalizer", lambda model: [])
    codec = PieceCodec(build_unigram_model(byte_fallback=False, squeeze_spaces=True))
    assert codec.encode(pa.array(["a b", "a  b"]))[1].tolist() == [True, False]


def test_single_token_strings_exclude_entries_unreachable_by_merge_order():
    vocabulary = {
        text: token_id
        for token_id, text in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_memo_cache_returns_correct_results_after_eviction():
    cache = MemoCache(lambda texts: pa.array(map(len, texts), pa.int32()), 500)
    rng = Random(0)
    for _ in range(20):
        texts = generate_text(rng, 100).split()
        assert cache(pa.array(texts, pa.large_string())).to_pylist() == list(
            map(len, texts)
        )
