import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.llm.search import ranking
from dockflow.llm.search.accumulators import QueryEvaluator, PostingList
from dockflow.llm.search.index import LexicalIndex
from dockflow.llm.search.ranking import Bm25, TaskSizes, search
from dockflow.llm.staging import stage
from tests.helpers import assert_same_rows, make_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_text

DOCS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(make_text(5 + n % 60, n % 150) for n in range(200))]
    )
]
ITEMS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            "İSTANBUL οδος",
            *(make_text(3 + n, 500 + n) for n in range(25)),
        ]
    )
)


def queries(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["term", "doc_id", "score", "rank", "block"], F.lit("clash")
    )
    return make_df(spark, "item_id bigint, text string", rows).withColumns(
        conflicting_columns
    )


def posting_list(gains: dict[int, int]) -> PostingList:
    return PostingList(*np.array(sorted(gains.items())).T, max(gains.values()))


@pytest.mark.parametrize(
    "k, bm25, sizes",
    [
        (5, Bm25(), TaskSizes(500, 60, 2)),
        (30, Bm25(), TaskSizes(500, 60, 2, first_wave=1)),
        (1, Bm25(12, 75), TaskSizes()),
        (99, Bm25(), TaskSizes()),
    ],
)
def test_rankings_match_brute_force(spark, k, bm25, sizes):
    index = LexicalIndex.build(documents(spark, DOCS), segment_bytes=1500)
    result_df = search(index, queries(spark, ITEMS.items()), k, bm25, sizes)
    assert_same_rows(
        result_df, brute_force.rank_documents(DOCS, ITEMS, k, **vars(bm25))
    )


@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(1, 4), min_size=1), min_size=1
    ),
    st.integers(1, 4),
    st.just(0) | st.integers(1, 12),
)
def test_pruning_keeps_all_documents_reaching_kth_score(terms, k, min_score):
    total_scores = np.array(
        [sum(gains.get(n, 0) for gains in terms) for n in range(12)]
    )
    evaluator = QueryEvaluator(12)
    for _ in range(2):
        candidates, scores = evaluator.contenders(
            [*map(posting_list, terms)], k, min_score
        )
        assert scores.tolist() == total_scores[candidates].tolist()
        assert set(
            np.flatnonzero(total_scores >= max(np.sort(total_scores)[-k], min_score, 1))
        ) <= set(candidates)


def test_common_terms_update_candidates_without_creating_accumulators():
    rare_term = {3: 90, 500: 91, 700: 5}
    common_term = dict.fromkeys(range(0, 10_000, 3), 2)
    evaluator = QueryEvaluator(10_000)
    candidates, scores = evaluator.contenders(
        [posting_list(rare_term), posting_list(common_term)], k=2
    )
    assert dict(zip(candidates, scores)) == {3: 92, 500: 91}
    assert evaluator.created == 3


def test_score_threshold_above_common_terms_stops_accumulator_creation_early():
    posting_lists = [
        posting_list({3: 90}),
        posting_list(dict.fromkeys(range(0, 10_000, 3), 2)),
    ]
    evaluator = QueryEvaluator(10_000)
    candidates, scores = evaluator.contenders(posting_lists, k=2, floor=92)
    assert (dict(zip(candidates, scores)), evaluator.created) == ({3: 92}, 1)


def test_first_wave_thresholds_reduce_candidates_to_merge(spark, monkeypatch):
    original_merge = ranking._merged
    candidate_counts = []

    def counting_merge(candidates_df, *sizes):
        candidate_counts.append((candidates_df := stage(candidates_df)).count())
        return original_merge(candidates_df, *sizes)

    monkeypatch.setattr(ranking, "_merged", counting_merge)
    # The duplicates all tie with their query's score threshold, so the lowest IDs must rank first.
    docs = [
        *enumerate(
            [*(make_text(20 + n % 30, n) for n in range(1000)), *["red fox"] * 40]
        )
    ]
    docs.sort(key=lambda doc: doc[0] % 41)
    items = dict(enumerate(["fox", *(make_text(20, 5000 + n) for n in range(10))]))
    index = LexicalIndex.build(documents(spark, docs), segment_bytes=500)
    result_df = search(
        index, queries(spark, items.items()), 3, sizes=TaskSizes(350, first_wave=1)
    )
    assert_same_rows(result_df, brute_force.rank_documents(docs, items, 3))
    # Without thresholds, each of the 100 shards would emit 3 candidates for each of 10 queries.
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 3000 / 2


def test_ties_break_by_id_and_duplicate_rows_are_separate_documents(spark):
    docs = [(n, "red fox" if n % 3 else "blue hen") for n in range(90, 0, -1)] + [
        (1, "red fox")
    ]
    index = LexicalIndex.build(documents(spark, [*docs, (None, "fox")]))
    result_df = search(
        index, queries(spark, [(7, "fox FOX"), (7, "red"), (None, "hen")]), k=4
    )
    assert [row.doc_id for row in result_df.orderBy("rank").collect()] == [1, 1, 2, 4]
    assert_same_rows(result_df, brute_force.rank_documents(docs, {7: "red fox"}, 4))


def test_persisted_index_can_be_extended(spark, tmp_path):
    partial_indexes = [
        LexicalIndex.build(documents(spark, DOCS[n::2]), str(tmp_path))
        for n in range(2)
    ]
    index = LexicalIndex(spark, partial_indexes[0].paths + partial_indexes[1].paths)
    assert all(path.startswith(str(tmp_path)) for path in index.paths)
    result_df = search(index, queries(spark, ITEMS.items()), k=3)
    assert_same_rows(result_df, brute_force.rank_documents(DOCS, ITEMS, 3))


@pytest.mark.parametrize(
    "texts, items", [([], ["a"]), ([None, "?!"], ["a"]), (["a", "b"], [])]
)
def test_empty_index_or_queries_return_no_rows(spark, texts, items):
    result_df = search(
        LexicalIndex.build(documents(spark, texts)), queries(spark, enumerate(items))
    )
    assert (result_df.columns, result_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )
