from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dockflow.llm.mixing import cyclic_weights, mix_sources
from dockflow.llm.queries import SOURCE_WEIGHTS
from dockflow.llm.staging import stage
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    get_executed_plan,
    make_text,
)


def test_each_stage_processes_output_of_previous_stage(spark):
    clean_rows = [(n, make_text(150, n), "aa", "ab"[n % 2]) for n in range(40)]
    invalid_rows = [
        (100, "это не то"),
        (101, None),
        (102, "1 2 3"),
        (None, make_text(150, 99)),
    ]
    exact_duplicates = [(200, clean_rows[0][1].replace(" ", "\t")), clean_rows[1]]
    near_duplicates = [(300, mutate_text(clean_rows[2][1], 1, 0))]
    docs = documents(
        spark, clean_rows + invalid_rows + exact_duplicates + near_duplicates
    )

    columns, ids_by_stage = docs.columns, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(apply_stage(spark, docs, ""))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert ids_by_stage["language_id"] == Counter([*range(40), 1, 200, 300])
    assert ids_by_stage["exact_dedup"] == Counter([*range(40), 300])
    assert ids_by_stage["near_dedup"] == Counter(range(40))
    assert Counter(n % 2 for n in ids_by_stage["mix_sources"].elements()) == {
        0: 29,
        1: 11,
    }
    assert (
        Counter(row.doc_id for row in docs.where("start = 0").collect())
        == ids_by_stage["mix_sources"]
    )


EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), (None, "no id")]
EXPECTED_RETAINED_IDS = {
    # No row has a language label, so only texts without letters are dropped.
    "language_id": [3, 4, 5, 5, 6, 8, 9],
    # Of the three texts with no content, the whitespace-only one is kept because it is the longest.
    "exact_dedup": [2, 3, 4, 5, 6, 7, 8, 9],
    # Texts without words never match, and matching is case-insensitive.
    "near_dedup": [0, 1, 2, 3, 5, 6, 7, 8, 9],
    "mix_sources": [3, 4, 5, 6, 7, 8, 9],
    "packing": [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9],
}


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, apply_stage):
    result = apply_stage(spark, documents(spark, EDGE_CASE_ROWS), "")
    expected = documents(
        spark, [EDGE_CASE_ROWS[n] for n in EXPECTED_RETAINED_IDS[name]]
    )
    if name == "packing":
        result = result.where("start = 0").select("doc_id")
        expected = expected.select("doc_id")
    assert_same_rows(result, expected)
    assert apply_stage(spark, documents(spark, []), "").collect() == []


def test_exact_dedup_does_not_shuffle_documents(spark):
    docs = documents(spark, [make_text(20, n % 90) for n in range(100)])
    deduped_df = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
        and deduped_df.count() == 90
    )


def test_each_partition_is_packed_in_schedule_order(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Each text fills exactly one window, and the input is ordered by source.
    docs = documents(
        session, [(n, "the " * 2047, "aa", "ab"[n >= 200]) for n in range(400)]
    )
    schedule = mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).schedule
    scheduled_ids = [row.doc_id for row in schedule.orderBy("position").collect()]
    mixed_df = stage(corpus_pipeline.mix_to_weights(session, docs, ""))
    pieces = corpus_pipeline.pack_sequences(session, mixed_df, "").select(
        "sequence_id", "doc_id"
    )
    pieces = sorted(pieces.collect())
    assert len(pieces) == len(scheduled_ids) and len(mixed_df.inputFiles()) == 8
    for file in mixed_df.inputFiles():
        partition_ids = set(pq.read_table(file)["doc_id"].to_pylist())
        packed_ids = [doc_id for _, doc_id in pieces if doc_id in partition_ids]
        assert packed_ids == [
            doc_id for doc_id in scheduled_ids if doc_id in partition_ids
        ]
        assert 0.5 < sum(doc_id < 200 for doc_id in packed_ids) / len(packed_ids) < 0.9


def test_end_to_end_run_packs_sequences_efficiently(spark, sample_tables):
    sequence_lengths = (
        corpus_pipeline.run(spark, sample_tables)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert (
        sum(tokens for _, tokens in sequence_lengths)
        > 0.97 * 2048 * len(sequence_lengths)
        > 500_000
    )
