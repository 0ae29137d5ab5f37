"""Test subword tokenization against the sentencepiece library. Malformed texts are synthetic."""

import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dockflow.llm.kernels.arrays import lengths_to_offsets
from dockflow.llm.subwords.codec import (
    PieceDecoder,
    PieceEncoder,
    decode_documents,
    encode_documents,
)
from dockflow.llm.subwords.merging import BpeMerger
from dockflow.llm.subwords.model import PieceType, Piece, PieceModel
from dockflow.llm.tokenizing import tokenizer_file
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, get_executed_plan, make_text

TEXT_FRAGMENTS = [
    *"aaeinst  \n\t\0.-=▁é中😀�﻿\U0010ffff",
    "the",
    "    ",
    "<s>",
    "<0x41>",
    "12",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel.read(path)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def encode_texts(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("chunk_symbols", [3, 256])
def test_encoding_matches_sentencepiece_regardless_of_chunk_size(
    model, library, chunk_symbols
):
    rng = random.Random(chunk_symbols)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 40)) for n in range(600)]
    texts += [
        prefix + char * n
        for prefix in ("", "b")
        for char in (" ", "a", "-")
        for n in range(70)
    ]
    texts += ["", make_text(300, 0).replace(" ", ""), ""]
    encoder = PieceEncoder(model, chunk_symbols)
    assert encode_texts(encoder, texts) == library.encode(texts)
    assert encode_texts(encoder, ["", ""]) == [[], []]


def test_encoding_scales_to_million_character_words(model, library):
    texts = [
        " " * 1_000_003,
        "b" + "a" * 1_000_000,
        "".join(filter(str.isalpha, make_text(9000, 0))),
    ]
    assert encode_texts(PieceEncoder(model), texts) == library.encode(texts)


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.text("abc", max_size=40), st.integers(1, 9))
def test_merges_highest_scoring_pair_first_and_leftmost_on_ties(
    rng, text, chunk_symbols
):
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("abc", repeat=n)
    ]
    # "c" is not in the vocabulary on its own, but can appear in longer pieces.
    scores = {piece: rng.randrange(4) for piece in ["a", "b", *rng.sample(ngrams, 70)]}
    expected = list(text)
    while scores.keys() & (
        pairs := [left + right for left, right in pairwise(expected)]
    ):
        best_index = pairs.index(max(pairs, key=lambda pair: scores.get(pair, -1)))
        expected[best_index : best_index + 2] = [pairs[best_index]]

    merger = BpeMerger(
        PieceModel(tuple(Piece(*item, PieceType.NORMAL) for item in scores.items())),
        chunk_symbols,
    )
    symbols, _ = merger.merge_texts(merger.symbols_of(text), np.array([0, len(text)]))
    assert [dict(enumerate(scores)).get(symbol, "c") for symbol in symbols] == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        28705,
        *library.encode("é 😀 a"),
        *(3 + byte for byte in " ▁".encode()),
    ]
    id_pools = edge_case_ids, range(3, 259), range(32_000)
    rows = [
        [rng.choice(rng.choice(id_pools)) for _ in range(n % 7)] for n in range(5000)
    ]
    rows += [rng.choices(edge_case_ids, k=n % 7) for n in range(5000)]
    ids = np.array([n for row in rows for n in row], np.int32)
    decoded = PieceDecoder(model).decode(
        ids, lengths_to_offsets([len(row) for row in rows])
    )
    assert decoded == [library.decode(row) for row in rows]


def test_edge_case_and_duplicate_id_rows_round_trip_without_shuffle(
    spark, model, library
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(200_000, 0)]),
        (3, "one"),
        (3, "other"),
    ]
    docs_df = documents(spark, [*rows, (None, "no id")]).withColumn(
        "ids", F.lit("clash")
    )
    result_df = decode_documents(encode_documents(docs_df, model), model)
    assert_same_rows(
        result_df, [(n, library.encode(text or ""), text or "") for n, text in rows]
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )


def test_handles_invalid_utf8_and_invalid_token_ids(spark, model, library):
    invalid_utf8 = [
        b"a\xffb",
        b"\xe2\x96 x",
        b"\xed\xa0\x80",
        b"\xc0\x80\xf4\x90\x80\x80",
    ]
    docs_df = make_df(spark, "doc_id bigint, text binary", enumerate(invalid_utf8))
    assert_same_rows(
        encode_documents(docs_df, model), enumerate(map(library.encode, invalid_utf8))
    )
    rows = [(1, None), (2, [None]), (3, [-1]), (4, [32_000]), (None, [5])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert_same_rows(
        decoded_df.drop("ids"),
        [(1, ""), *((n, library.decode([0])) for n in (2, 3, 4))],
    )


def test_normalizer_settings_are_applied_or_rejected(path, tmp_path):
    def write_model_with_normalizer_field(field_number: int, value: int) -> str:
        variant_path = tmp_path / f"{field_number}.model"
        variant_path.write_bytes(
            Path(path).read_bytes() + bytes([3 << 3 | 2, 2, field_number << 3, value])
        )
        return str(variant_path)

    no_prefix_path = write_model_with_normalizer_field(3, 0)
    texts = ["the cat", " the cat", ""]
    expected = SentencePieceProcessor(model_file=no_prefix_path).encode(texts)
    model = PieceModel.read(no_prefix_path)
    assert encode_texts(PieceEncoder(model), texts) == expected
    assert PieceDecoder(model).decode(
        np.array(expected[1]), lengths_to_offsets([2])
    ) == [" the cat"]
    with pytest.raises(ValueError, match="unescaped spaces"):
        PieceModel.read(write_model_with_normalizer_field(5, 0))


def variant(
    path: str, output_dir: Path, user_symbols: list[str], prefix: bool, squeezes: bool
) -> str:
    """Copy a model file, adding user-defined pieces and overriding its whitespace settings."""
    texts = [text.encode() for text in user_symbols]
    pieces = [
        bytes([1 << 3 | 2, len(text), *text, 3 << 3, PieceType.USER_DEFINED])
        for text in texts
    ]
    piece_fields = b"".join(bytes([1 << 3 | 2, len(piece)]) + piece for piece in pieces)
    normalizer_spec = bytes([3 << 3 | 2, 4, 3 << 3, prefix, 4 << 3, squeezes])
    (output_dir / "variant.model").write_bytes(
        Path(path).read_bytes() + piece_fields + normalizer_spec
    )
    return str(output_dir / "variant.model")


@pytest.mark.parametrize("prefix, squeezes", list(product([False, True], repeat=2)))
def test_user_defined_pieces_and_whitespace_collapsing_match_sentencepiece(
    path, tmp_path, prefix, squeezes
):
    user_symbols = ["<|turn|>", "<|turn|>\n", "|><", "▁[end]", "aaeei", "\U0010ffff"]
    variant_path = variant(path, tmp_path, user_symbols, prefix, squeezes)
    rng = random.Random(0)
    model = PieceModel.read(variant_path)
    library = SentencePieceProcessor(model_file=variant_path)
    fragments = [*TEXT_FRAGMENTS, *user_symbols, "[end]", "<|turn"]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(600)]
    texts += [
        *map("".join, product([" ", "▁", "a", "[end]"], repeat=3)),
        "<|turn|>" * 300,
        "",
    ]
    encoder, rows = PieceEncoder(model, chunk_symbols=3), library.encode(texts)
    assert encode_texts(encoder, texts) == rows
    assert encode_texts(encoder, ["", "plain"]) == library.encode(["", "plain"])

    edge_case_ids = [
        0,
        1,
        35,
        259,
        264,
        28705,
        28705,
        *range(32_000, len(model.pieces)),
    ]
    rows += [rng.choices(edge_case_ids, k=n % 6) for n in range(3000)]
    ids = np.array([n for row in rows for n in row], np.int32)
    decoded = PieceDecoder(model).decode(
        ids, lengths_to_offsets([len(row) for row in rows])
    )
    assert decoded == [library.decode(row) for row in rows]


def test_rejects_user_defined_piece_that_prevents_whitespace_collapsing(path, tmp_path):
    with pytest.raises(ValueError, match="spared from squeezing"):
        PieceModel.read(variant(path, tmp_path, ["a  b"], prefix=True, squeezes=True))
