import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockflow.llm.packing import (
    Piece,
    assemble_sequences,
    select_fill_level,
    fill_windows,
    pack_documents,
)
from dockflow.llm.tokenizing import CachingEncoder, tokenizer_file
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, get_executed_plan, make_text

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize(
    "name, cache_bytes", [(BY_WORD, 1 << 20), (BY_WORD, 3000), (BY_BYTE, 0)]
)
def test_caching_encoder_matches_tokenizer(name, cache_bytes):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingEncoder(Path(tokenizer_file(name)).read_text("utf-8"), cache_bytes)
    fragments = [
        *"aSΣİß1.' \t\n\x0b\r\x1c\x85\xa0\u0301\u2028😀\0",
        "'s",
        "<|endoftext|>",
        " the ",
    ]
    rng = random.Random(0)
    random_batches = [
        ["".join(rng.choices(fragments, k=n)) for n in range(60)] for _ in range(4)
    ]
    for texts in [
        [""],
        [" ", "\xa0"],
        *random_batches,
        [make_text(900, 0)],
        [make_text(900, 1)],
    ]:
        ids, offsets = encoder.encode(
            pa.array([text.encode() for text in ["sliced", *texts]])[1:]
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_selected_fill_level_minimizes_sum_of_squares(open_counts, length):
    def sum_of_squares_after(level: int) -> int:
        counts = [0, *open_counts, 0]
        counts[level] -= 1
        counts[level + length] += 1
        return sum(count**2 for count in counts[1:-1])

    levels = [
        level for level in range(11 - length) if level == 0 or open_counts[level - 1]
    ]
    assert select_fill_level(np.array([0, *open_counts, 0.0]), length) == min(
        levels[::-1], key=sum_of_squares_after
    )


@pytest.mark.parametrize("lengths, most_cut", [(range(1, 65), 0.05), ([40], 0.5)])
def test_windows_are_full_and_few_pieces_are_split(lengths, most_cut):
    sizes = random.Random(0).choices(lengths, k=3000)
    pieces = [Piece(n, size, 0, bytes(4 * size)) for n, size in enumerate(sizes)]
    windows = list(fill_windows(pieces, 64))
    fill_levels = [sum(piece.length for piece in window) for window in windows]
    assert max(fill_levels) == 64 and sum(fill_levels) == sum(sizes) > 0.995 * 64 * len(
        windows
    )
    pieces_per_doc = Counter(piece.doc_id for window in windows for piece in window)
    assert sum(count > 1 for count in pieces_per_doc.values()) < most_cut * len(pieces)


def test_packing_matches_brute_force_with_many_open_windows():
    sizes = random.Random(0).choices(range(700, 1501), k=30_000)
    pieces = (Piece(n, size, 0, bytes(4 * size)) for n, size in enumerate(sizes))
    windows = [
        [piece.doc_id for piece in window] for window in fill_windows(pieces, 2048)
    ]
    full_windows, open_windows = brute_force.pack_by_sum_of_squares(sizes, 2048)
    assert windows[: len(full_windows)] == full_windows and len(open_windows) > 4000
    remaining_ids = {n for window in windows[len(full_windows) :] for n in window}
    assert remaining_ids == {n for window in open_windows for n in window}


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, *(make_text(n, n) for n in range(1, 150))]
    pieces = pack_documents(
        documents(spark, texts), tokenizer_file(BY_WORD), end_id=1, window=256
    )
    assert "Exchange" not in get_executed_plan(pieces)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 7, 256).collect()
    }
    restored = defaultdict(list)
    offsets = defaultdict(list)
    for piece in pieces.coalesce(1).sortWithinPartitions("start").collect():
        assert piece.start == len(restored[piece.doc_id, piece.doc_tokens])
        ids = unpack_token_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        restored[piece.doc_id, piece.doc_tokens] += ids
        offsets[piece.sequence_id].append(piece.offset)

    tokenizer = Tokenizer.from_file(tokenizer_file(BY_WORD))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert restored == {(n, len(ids)): ids for n, ids in enumerate(expected)}
    for sequence_id, sequence in sequences.items():
        *starts, num_tokens = 0, *accumulate(sequence.lengths)
        assert sorted(offsets[sequence_id]) == starts
        assert unpack_token_ids(sequence.ids)[num_tokens:] == [7] * (256 - num_tokens)


def test_sequences_are_consistent_when_recomputation_reorders_rows(spark):
    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    docs = documents(spark, [make_text(1 + n % 9, n) for n in range(200)]).repartition(
        1
    )
    docs = docs.mapInArrow(permute_rows, docs.schema)
    pieces = pack_documents(docs, tokenizer_file(BY_WORD), end_id=1, window=64)
    sequences = assemble_sequences(pieces, pad_id=0, window=64)
    halves = [
        sequences.where(f"sequence_id % 2 = {half}").collect() for half in range(2)
    ]
    token_counts = Counter(
        n for half in halves for row in half for n in unpack_token_ids(row.ids) if n
    )
    assert token_counts == Counter(
        n for piece in pieces.collect() for n in unpack_token_ids(piece.ids)
    )


def test_duplicate_rows_are_packed_separately(spark):
    docs = documents(spark, [(1, "the"), (1, "the"), (2, None), (None, "the")])
    pieces = pack_documents(docs, tokenizer_file(BY_WORD), end_id=1).collect()
    assert sorted((piece.doc_id, piece.length) for piece in pieces) == [
        (1, 2),
        (1, 2),
        (2, 1),
    ]
