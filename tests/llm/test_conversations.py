"""Tests for the conversation trie. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from dockflow.llm.conversations import prefixes, rollup
from dockflow.llm.conversations.trie import build_trie
from tests.helpers import assert_same_rows, make_df
from tests.llm import brute_force

CONFLICTING_COLUMNS = (
    "depth digest tokens cell node high low last band line offset size".split()
)


def make_turns_df(spark, rows):
    turns_df = make_df(
        spark, "conv_id bigint, turn int, role string, text string", rows
    )
    return turns_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("7")))


def assert_matches_brute_force(
    spark, conversations: dict[int, list[tuple]], **options
) -> None:
    rows = [
        (n, t, *message)
        for n, turns in conversations.items()
        for t, message in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = make_df(spark, "conv_id bigint", [(n,) for n in conversations])
    nodes = build_trie(
        make_turns_df(spark, rows), conv_ids_df, **options
    ).with_ending_digests()
    assert_same_rows(nodes.drop("tokens"), brute_force.build_trie_nodes(conversations))


@pytest.mark.parametrize("band_height", [3, 32])
def test_branching_trie_is_independent_of_band_height(spark, monkeypatch, band_height):
    monkeypatch.setattr(prefixes, "CELL_BITS", 2)
    rng = random.Random(band_height)
    conversations = {-5: []}
    messages = [
        ("user", "hi"),
        ("user", "é😀"),
        ("bot", "hi"),
        ("", ""),
        ("use", "rhi"),
    ]
    for conv_id in rng.sample(range(10**6), 300):
        base_turns = rng.choice(list(conversations.values()))
        shared_prefix = base_turns[: len(base_turns) - rng.randrange(3)]
        conversations[conv_id] = shared_prefix + rng.choices(
            messages, k=rng.randrange(5)
        )
    assert max(map(len, conversations.values())) > 9
    assert_matches_brute_force(spark, conversations, band_height=band_height)


def test_deep_conversation_needs_few_rollup_passes(spark, monkeypatch):
    original_subtree_sums = rollup.subtree_sums
    depths = []

    def spy_subtree_sums(values, paths, max_depth, height):
        depths.append(max_depth)
        return original_subtree_sums(values, paths, max_depth, height)

    monkeypatch.setattr(rollup, "subtree_sums", spy_subtree_sums)
    lengths = {1: 20_000, 2: 1024}
    rows = [
        (n, turn, "user", "ab")
        for n, length in lengths.items()
        for turn in range(length)
    ]
    nodes = build_trie(make_turns_df(spark, [*rows, (2, 1024, "user", "c")])).nodes
    expected = [
        (1, d, 1 + (d <= 1024), 2 * max(1025 - max(d, 1), 0)) for d in range(20_001)
    ]
    actual = nodes.select("conv_id", "depth", "n_leaves", "saved_tokens")
    assert_same_rows(actual, [*expected, (2, 1025, 1, 0)])
    assert depths == [625, 19]


def test_heavily_duplicated_conversation_collapses_to_one_path(spark):
    common = [("system", "x" * 300), ("user", "hello")]
    conversations = {
        n: common if n % 3 else [common[0], ("user", str(n))] for n in range(-9, 9999)
    }
    assert_matches_brute_force(
        spark, conversations | {10**12: [("user", "y" * 3_000_000)]}
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, 5, "a", None), (1, None, None, "x"), (2, -9, "", "x"), (2, 0, "a", "")]
    rows += [(3, 0, "a", "p"), (3, 0, "a", "q"), (4, 1, "a", "q"), (4, 1, "a", "p")]
    rows += [(5, 0, "a", "twice"), (5, 0, "a", "twice"), (None, 0, "a", "nobody")]
    trie = build_trie(make_turns_df(spark, rows), tokens=F.col("tokens").cast("int"))
    assert_same_rows(
        trie.endings, [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2), (5, 5, 2)]
    )
    assert_same_rows(trie.nodes.where("depth = 0"), [(1, 0, None, 5, 3, 0, 3, 4 * 7)])


def test_empty_input_yields_no_nodes(spark):
    trie = build_trie(make_turns_df(spark, []))
    assert trie.with_ending_digests().collect() == trie.endings.collect() == []
