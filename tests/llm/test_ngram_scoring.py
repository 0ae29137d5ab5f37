from math import log10

import pytest
from pyspark.sql import functions as F

from dockflow.llm.ngram_scoring import score_documents
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    make_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(make_text(120, seed) for seed in range(30)),
    mutate_text(make_text(120, 0), 5, 0),
]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_brute_force(spark, order):
    docs = documents(spark, TEXTS).repartition(3)
    scores = collect_by_id(
        score_documents(docs, order=order, block_bytes=4000, shard_ngrams=2000)
    )
    for n, expected in enumerate(brute_force.backoff_scores(TEXTS, None, order, 0.4)):
        num_words = len(brute_force.split_words(TEXTS[n]))
        assert (scores[n]["n_words"], scores[n]["log10_score"]) == (
            num_words,
            pytest.approx(expected),
        )
        perplexity = pytest.approx(10 ** (-expected / num_words)) if num_words else None
        assert scores[n]["perplexity"] == perplexity


def test_reference_corpus_gives_lower_perplexity_to_same_language(spark):
    corpus = [make_text(300, seed) for seed in range(20)]
    texts = [corpus[0], make_text(200, 99), make_text(200, 99, "bb"), None]
    scores = collect_by_id(
        score_documents(documents(spark, texts), documents(spark, corpus))
    )
    expected = brute_force.backoff_scores(texts, corpus, 3, 0.4)
    assert [scores[n]["log10_score"] for n in range(4)] == pytest.approx(expected)
    assert scores[0]["perplexity"] < scores[1]["perplexity"] < scores[2]["perplexity"]
    assert (scores[0]["n_unseen"], scores[2]["n_unseen"]) == (0, 200)


def test_duplicate_rows_count_toward_each_other_and_null_ids_are_dropped(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d")]
    scores = score_documents(documents(spark, rows)).collect()
    assert [(row.doc_id, 10**row.log10_score) for row in scores] == [
        (7, pytest.approx(0.25))
    ] * 2


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_corpus(spark, texts):
    scores = score_documents(documents(spark, texts)).drop("doc_id").collect()
    assert [tuple(row) for row in scores] == [(0, 0, 0.0, None)] * len(texts)


def test_skewed_ngram_exceeding_shard_capacity_is_fully_counted(spark):
    texts = [f"to be {make_text(2, n % 20)}" for n in range(60)]
    scores = collect_by_id(
        score_documents(documents(spark, texts), block_bytes=1, shard_ngrams=20)
    )
    expected = brute_force.backoff_scores(texts, None, 3, 0.4)
    assert [scores[n]["log10_score"] for n in range(60)] == pytest.approx(expected)


@pytest.mark.parametrize("shard_ngrams", [10**7, 10**5])
def test_millions_of_distinct_ngrams_do_not_collide(spark, shard_ngrams):
    words = F.transform(
        F.sequence(F.lit(1), F.lit(1000)), lambda n: F.concat_ws("x", "id", n)
    )
    docs = (
        spark.range(2000).select("id", F.array_join(words, " ")).toDF("doc_id", "text")
    )
    scores = score_documents(docs, shard_ngrams=shard_ngrams).select(
        "n_unseen", "log10_score"
    )
    all_unseen_score = 1000 * log10(0.4**3 / 1_999_000) - 3 * log10(0.4)
    assert_same_rows(scores, [(1000, all_unseen_score)] * 2000)
