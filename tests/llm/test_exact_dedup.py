from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockflow.llm import exact_dedup, queries_sql
from dockflow.llm.documents import filter_kept_documents
from dockflow.llm.exact_dedup import find_exact_copies
from tests.helpers import assert_same_rows, sql
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, make_text

HEADER = make_text(30, 0)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "x" * 69_999 + "y",
    "one\0",
    *(f"{HEADER} {n % 150}" for n in range(200)),
    *("the hot" + " " * (n % 3) + "text" for n in range(300)),
]


@pytest.mark.parametrize("ranges", [1, 7, 400])
def test_duplicate_groups_are_independent_of_range_boundaries(spark, ranges):
    docs = documents(spark, TEXTS)
    expected = sql(
        queries_sql.EXACT_DUPLICATES, documents=docs.select("doc_id", "text").toArrow()
    )
    assert_same_rows(find_exact_copies(docs, ranges=ranges).drop("text_hash"), expected)


def test_duplicate_groups_match_pairwise_comparison(spark):
    contents = [b"".join((text or "").encode().split()) for text in TEXTS]
    expected = []
    for doc_id, content in enumerate(contents):
        group_ids = [other for other in range(len(TEXTS)) if contents[other] == content]
        keep_id = max(group_ids, key=lambda other: len(TEXTS[other] or ""))
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                sha256(content).hexdigest(),
            )
        )
    assert_same_rows(
        find_exact_copies(documents(spark, TEXTS)).drop("text_hash"), expected
    )


def test_hot_key_and_common_prefix_do_not_skew_ranges(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(exact_dedup, "stage", lambda df: staged_dfs.append(df) or df)
    find_exact_copies(documents(spark, TEXTS), ranges=20)
    assert (
        staged_dfs[0].groupBy("range").count().agg(F.max("count")).first()[0]
        < len(TEXTS) / 8
    )


def test_keeps_one_duplicate_row_with_all_columns(spark):
    rows = [
        (1, "a b", "aa", "x"),
        (1, "a b", "aa", "y"),
        (2, "ab"),
        (2, "other"),
        (None, "c"),
    ]
    docs = documents(spark, rows)
    result_df = find_exact_copies(docs)
    expected = [(1, 1, 3, True), (1, 1, 3, False), (2, 1, 3, False), (2, 2, 1, True)]
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert_same_rows(
        filter_kept_documents(result_df, docs), documents(spark, [rows[0], rows[3]])
    )


def test_supports_custom_dedup_key(spark):
    results = collect_by_id(
        find_exact_copies(documents(spark, ["Ab", "aB", "a b"]), F.lower("text"))
    )
    assert [results[n]["keep_id"] for n in range(3)] == [0, 0, 2]
