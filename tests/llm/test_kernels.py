"""Property-based tests that compare the vectorised kernels with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dockflow.llm.kernels import arrays, varints
from dockflow.llm.kernels.words import find_window_starts, hash_words

rows_of_numbers = st.lists(st.lists(st.integers(0, 2**50), max_size=6), max_size=6)
texts = st.lists(
    st.text("aB \n\0é", max_size=12) | st.text("ab", min_size=30), min_size=1
)


@given(rows_of_numbers)
def test_varint_packing_round_trips(rows):
    offsets = arrays.lengths_to_offsets([len(row) for row in rows])
    for prepare, pack, unpack in (
        (list, varints.pack, varints.unpack),
        (sorted, varints.pack_sorted, varints.unpack_sorted),
    ):
        values = np.array([value for row in rows for value in prepare(row)], np.int64)
        unpacked, unpacked_offsets = unpack(pack(values, offsets))
        assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
            values.tolist(),
            offsets.tolist(),
        )


@given(texts)
def test_word_hashes_match_iff_words_are_equal(texts):
    data = [text.encode() for text in texts]
    hashes, offsets = hash_words(pa.array([b"sliced off", *data])[1:], lower=True)
    words = [word for text in data for word in text.lower().split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in data]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )
    assert len(find_window_starts(offsets, 3)) == sum(
        max(len(text.split()) - 2, 0) for text in data
    )


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))))
def test_components_are_labelled_by_min_node(edges):
    expected = list(range(12))
    for src, dst in edges:
        low, high = sorted([expected[src], expected[dst]])
        expected = [low if label == high else label for label in expected]
    assert (
        arrays.label_components(12, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert [key for batch_keys in rebatched for key in batch_keys] == keys
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))
