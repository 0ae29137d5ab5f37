import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.llm.substrings import removal
from dockflow.llm.substrings.index import SuffixIndex
from dockflow.llm.substrings.removal import (
    remove_indexed_repeats,
    deduplicate_substrings,
)
from dockflow.llm.substrings.sampling import HEAD_BYTES, find_window_anchors
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    get_executed_plan,
    make_text,
)


def assert_matches_brute_force(result_df, texts: list, window: int) -> None:
    rows_by_id = collect_by_id(result_df)
    assert len(rows_by_id) == len(texts)
    for doc_id, expected in enumerate(
        brute_force.remove_repeated_substrings(texts, window)
    ):
        spans = [(span["start"], span["end"]) for span in rows_by_id[doc_id]["removed"]]
        assert (spans, rows_by_id[doc_id]["remaining"]) == expected, doc_id


def make_overlapping_texts(count: int) -> list[str]:
    """Generate texts from overlapping excerpts of a few passages, separated by random filler."""
    rng = random.Random(count)
    passages = [
        make_text(30, 0),
        make_text(30, 1, "bb"),
        "ab" * 70,
        "\0" * 90,
        "wher. " * 30,
    ]

    def make_fragment() -> str:
        excerpt = rng.choice(passages)[rng.randrange(40) :][: rng.randrange(30, 110)]
        return excerpt + "".join(rng.choices("ab\0é", k=rng.randrange(6)))

    return [
        "".join(make_fragment() for _ in range(rng.randrange(4))) for _ in range(count)
    ]


@given(st.text("ab", min_size=50, max_size=150) | st.text(min_size=50))
def test_anchor_depends_only_on_window_content(text):
    data = text.encode()
    for start, anchor in enumerate(find_window_anchors(data, 50)):
        assert [anchor - start] == find_window_anchors(
            data[start : start + 50], 50
        ).tolist()
        assert 0 <= anchor - start <= 50 - HEAD_BYTES


def test_removes_duplicate_substrings_at_exact_byte_offsets(spark):
    long_text = make_text(30_000, 0)
    passage = make_text(200, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{make_text(200, size)[:size]}{delimiter}"
            for size in (399, 400, 401)
            for delimiter in "<>"
        ),
        *(long_text, long_text[65_300:65_900], long_text[-400:]),
        *(passage[:300], passage[300:600], passage[:600]),
        f"{make_text(90, 2)} between {make_text(90, 2)}",
        *(
            "y" * 400,
            "z" * 401,
            make_text(400, 3, "bb"),
            mutate_text(make_text(400, 3, "bb"), 4, 0),
        ),
    ]
    assert_matches_brute_force(
        deduplicate_substrings(documents(spark, texts)), texts, 400
    )


@pytest.mark.parametrize("max_group", [1000, 1])
def test_reports_exact_word_spans_for_passages_too_short_to_remove(
    spark, monkeypatch, max_group
):
    monkeypatch.setattr(removal, "MAX_GROUP", max_group)
    long_text = make_text(20_000, 0).split()
    texts = [*EDGE_CASE_TEXTS, "to be or not " * 40]
    for size in (49, 50, 51):
        words = [word[:4] for word in make_text(size, size).split()]
        texts += [
            f"{make_text(9, n)} <{n} {sep.join(words)} {n}>"
            for n, sep in enumerate(" \n")
        ]
    texts += map(
        " ".join,
        (long_text, long_text[8170:8230], long_text[8200:8290], long_text[-50:]),
    )
    rows_by_id = collect_by_id(
        deduplicate_substrings(documents(spark, texts), batches=1, passage_words=50)
    )
    for n, expected in enumerate(brute_force.find_repeated_ngram_spans(texts, 50)):
        assert [
            tuple(span.values()) for span in rows_by_id[n]["passages"]
        ] == expected, n
    assert (
        sum(bool(row["passages"]) and not row["removed"] for row in rows_by_id.values())
        >= 4
    )


def test_shard_count_scales_with_corpus_and_join_does_not_shuffle_texts(
    session, monkeypatch
):
    monkeypatch.setattr(removal, "SHARD_BYTES", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    texts_df, num_shards = removal._bucket_documents(
        documents(session, [f"{n:0100}" for n in range(130)])
    )
    assert num_shards == len(texts_df.inputFiles()) == 13
    counts_df = texts_df.groupBy(
        (F.col("doc_id") + 1).alias("doc_id"), "text_hash"
    ).count()
    plan = get_executed_plan(texts_df.join(counts_df, ["doc_id", "text_hash"], "left"))
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_levels_merge_geometrically_and_skewed_prefixes_lose_no_matches(spark):
    # A long text in each batch makes the batches about equal in size.
    texts = make_overlapping_texts(348) + [
        make_text(12_000, seed) for seed in range(10, 14)
    ]
    docs_df, index, level_counts = (
        documents(spark, texts),
        SuffixIndex(shards=3, window=64),
        [],
    )
    for batch in range(4):
        index = index.add(docs_df.where(F.col("doc_id") % 4 == batch))
        level_counts.append(len(index.levels))
        assert all(
            older.size > 1.5 * newer.size for older, newer in pairwise(index.levels)
        )
    assert level_counts == [1, 1, 2, 1]
    [level] = index.levels
    shards = [
        f.to_table()["head"].to_pylist()
        for f in pq.ParquetDataset(level.path).fragments
    ]
    assert len(shards) == 3 and all(
        prefixes == sorted(set(prefixes)) for prefixes in shards
    )
    assert "Exchange" not in get_executed_plan(index.merge_scan(spark, level, level))
    assert spark.catalog.listTables(pattern="corpus_*") == []
    for max_group in (1000, 3):
        assert_matches_brute_force(
            remove_indexed_repeats(docs_df, index, max_group), texts, 64
        )


def test_persisted_index_tolerates_interrupted_job_and_duplicate_batch(
    spark, tmp_path, stop_at_write
):
    def open_index() -> SuffixIndex:
        return SuffixIndex.kept_at(
            spark, str(tmp_path / "my index"), shards=2, window=64
        )

    texts = [*make_overlapping_texts(40), make_text(50, 8), make_text(50, 9)]
    docs_df = documents(spark, texts)
    first_batch, second_batch = (
        docs_df.where(F.col("doc_id") % 2 == batch) for batch in range(2)
    )
    index = open_index().add(first_batch)
    with stop_at_write(1):
        open_index().add(second_batch)
    assert open_index() == index
    assert all(str(tmp_path) in path for path in (*index.matches, index.levels[0].path))

    open_index().add(second_batch).add(second_batch)
    assert_matches_brute_force(remove_indexed_repeats(docs_df, open_index()), texts, 64)
    with pytest.raises(ValueError, match="window=64"):
        SuffixIndex.kept_at(spark, index.folder, shards=2)


def test_duplicate_row_does_not_match_itself(spark):
    unique_text = make_text(100, 0)
    shared_text = make_text(100, 1)
    rows = [
        (1, unique_text),
        (1, unique_text),
        (None, unique_text),
        (2, shared_text),
        (2, f"{shared_text}!"),
    ]
    result_df = deduplicate_substrings(documents(spark, rows), batches=1).select(
        "doc_id", "remaining"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, unique_text.encode()),
        (2, b""),
        (2, b"!"),
    ]
