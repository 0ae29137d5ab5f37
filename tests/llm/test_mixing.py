from collections import Counter
from itertools import accumulate, cycle
from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F

from dockflow.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents

# One source dominates, and two are too small for their weight.
SOURCE_DOC_COUNTS = {"B": 3, "a": 400, "b": 60, "é": 2, "😀": 90, None: 50}
ROWS = [
    (1000 * source_index + n, "word " * (5 + n % 9), None, source)
    for source_index, (source, count) in enumerate(SOURCE_DOC_COUNTS.items())
    for n in range(count)
] + [(-1, None, None, "a"), (-2, " \n", None, "~blank")]
WEIGHTS = (5, 2, 1)
MAX_DOC_LENGTH = 13


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), cyclic_weights(WEIGHTS))


def test_source_targets_match_water_filling_allocation(mix):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(brute_force.split_words(text))
    weights = dict(zip([*sorted(filter(None, source_sizes)), None], cycle(WEIGHTS)))
    targets = brute_force.water_fill_budget(
        source_sizes, weights, source_sizes.total(), 3
    )
    usage = collect_by_id(mix.usage())
    assert len(usage) == len(ROWS)
    for row in usage.values():
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 2 * MAX_DOC_LENGTH
        for source, target in targets.items()
    )
    assert 0 <= source_sizes.total() - sampled_sizes.total() < MAX_DOC_LENGTH


def test_schedule_is_contiguous_and_matches_target_shares_at_midpoint(spark, mix):
    schedule = mix.schedule.orderBy("position").collect()
    assert [row.position for row in schedule] == [
        0,
        *accumulate(row.size for row in schedule),
    ][:-1]
    docs = documents(spark, ROWS)
    mixed_df = mix.rows_of(docs)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in schedule
    ]

    usage = collect_by_id(mix.documents)
    first_half_sizes = Counter()
    for row in schedule:
        if row.position < schedule[-1].position / 2:
            first_half_sizes[
                usage[row.doc_id]["source"], usage[row.doc_id]["target"]
            ] += row.size
    assert all(
        abs(size - target / 2) <= 2 * MAX_DOC_LENGTH
        for (_, target), size in first_half_sizes.items()
    )


def test_schedule_matches_reference_fair_queue(mix):
    rows = mix.documents.withColumn("draw", F.xxhash64("doc_id", F.lit(0))).collect()
    candidates = []
    for source_index, source in enumerate(
        [*sorted({row.source for row in rows} - {None}), None]
    ):
        queue = [row for row in rows if row.source == source]
        num_buckets, cumulative_size = ceil(sqrt(len(queue))), 0
        queue.sort(key=lambda row: (row.draw % num_buckets, row.draw))
        for epoch, row in (
            (epoch, row) for epoch in range(3) for row in queue if row.size
        ):
            cumulative_size += row.size
            candidates.append(
                (
                    cumulative_size / row.target,
                    source_index,
                    row.doc_id,
                    epoch,
                    row.size,
                )
            )
    budget, position, expected = sum(row.size for row in rows), 0, []
    for *_, doc_id, epoch, size in sorted(candidates):
        expected += [(doc_id, epoch, position)] * (position + size <= budget)
        position += size
    assert_same_rows(mix.schedule.select("doc_id", "epoch", "position"), expected)
    sample_counts = Counter(doc_id for doc_id, _, _ in expected)
    assert all(
        row.taken == sample_counts[row.doc_id] * row.size
        for row in mix.usage().collect()
    )


def test_finish_time_ties_are_broken_by_source(spark):
    docs = documents(
        spark, [(n, "one word", None, [None, "b", "a"][n % 3]) for n in range(12)]
    )
    rows = mix_sources(docs, cyclic_weights([1]), budget=14).rows_of(docs).collect()
    assert [row.source for row in rows] == ["a", "b", None, "a", "b", None, "a"]


def test_schedule_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    def collect_schedule(seed: int) -> list:
        docs = documents(spark, ROWS[::-1]).repartition(5)
        return sorted(
            mix_sources(docs, cyclic_weights(WEIGHTS), seed=seed).schedule.collect()
        )

    assert collect_schedule(0) == sorted(mix.schedule.collect()) != collect_schedule(1)


def test_named_weights_with_oversized_budget_and_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (2, long_text),
        (3, "c", None, "unnamed"),
    ]
    docs = documents(spark, [*rows, (None, "no id", None, "x")])
    usage = collect_by_id(
        mix_sources(docs, named_weights({"x": 1, None: 2}), 10**9, max_epochs=2).usage()
    )
    assert {n: (row["taken"], row["target"]) for n, row in usage.items()} == {
        1: (4, 4.0),
        2: (400_000, 400_000.0),
        3: (0, 0.0),
    }


def test_small_budget_is_filled_but_not_exceeded(spark):
    mix = mix_sources(
        documents(spark, ROWS), named_weights({"a": 1, "b": 1}), budget=100
    )
    assert 100 - MAX_DOC_LENGTH < sum(row.size for row in mix.schedule.collect()) <= 100
