"""Tests for the predefined corpus queries, run against sample and empty tables."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockflow.llm import queries, queries_sql
from dockflow.llm.tokenizing import tokenizer_file
from tests.helpers import assert_same_rows, sql
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_sample_documents

QUERIES = [
    queries.backoff_scores,
    queries.source_mix,
    queries.near_duplicates,
    queries.compression_verdicts,
    queries.exact_duplicates,
    queries.predicted_languages,
    queries.personal_data_spans,
    queries.packed_pieces,
    queries.quality_scores,
    queries.repeated_passages,
    queries.benchmark_search,
    queries.piece_round_trips,
]


@pytest.fixture(scope="module")
def texts(sample_tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_sample_documents(sample_tables).to_pylist()
    }


@pytest.fixture(scope="module")
def quality(sample_tables) -> dict[int, int]:
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, sample_tables, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample_tables}/{name}")[:0], tmp_path / name)
    result = query(spark, str(tmp_path))
    assert "doc_id" in result.columns and result.collect() == []


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.exact_duplicates, queries.personal_data_spans]
)
def test_native_queries_do_not_use_rdd_api(spark, sample_tables, monkeypatch, query):
    monkeypatch.setattr(type(spark.range(0)), "rdd", None)
    assert query(spark, sample_tables).count() == len(
        read_sample_documents(sample_tables)
    )


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.near_duplicates, queries.benchmark_search],
)
def test_queries_match_reference_sql(spark, sample_tables, query):
    statement = getattr(queries_sql, query.__name__.upper())
    benchmark_table = pq.read_table(f"{sample_tables}/benchmark.parquet")
    expected = sql(
        statement,
        documents=read_sample_documents(sample_tables),
        benchmark=benchmark_table,
    )
    result = query(spark, sample_tables).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_repeated_passages(spark, sample_tables, texts):
    deduped = brute_force.remove_repeated_substrings(list(texts.values()), 400)
    sizes = {n: len(text.encode()) for n, text in texts.items()}
    passages = brute_force.find_repeated_ngram_spans(list(texts.values()), 50)
    repeated_word_counts = [
        sum(end - start for start, end in spans) for spans in passages
    ]
    expected = [
        (
            n,
            size,
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
            num_repeated,
        )
        for (n, size), (spans, remaining), num_repeated in zip(
            sizes.items(), deduped, repeated_word_counts
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_tables), expected)


def test_personal_data_spans(spark, sample_tables, texts):
    results = collect_by_id(queries.personal_data_spans(spark, sample_tables))
    for n, text in texts.items():
        spans = brute_force.find_rule_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            results[n]["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            results[n]["spans"].split(",")[: len(serialized_spans)] == serialized_spans
        )
        for kind in ("email", "ip", "card", "phone"):
            assert results[n][f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_packed_pieces(spark, sample_tables, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        n: np.array([*encoding.ids, 1], "<u4") for n, encoding in zip(texts, encoded)
    }
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, sample_tables).collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sequence_lengths.total()
        == sum(map(len, ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )


def test_piece_round_trips(spark, sample_tables, texts):
    processor = SentencePieceProcessor(
        model_file=tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)
    )

    def compute_digests(ids: list[int]) -> list[str]:
        serialized = ",".join(map(str, ids)), processor.decode(ids)
        return [sha256(text.encode()).hexdigest() for text in serialized]

    encoded = zip(texts, processor.encode(list(texts.values())))
    expected = [(n, len(ids), *compute_digests(ids)) for n, ids in encoded]
    assert_same_rows(queries.piece_round_trips(spark, sample_tables), expected)


def test_language_id_accuracy_on_held_out_set(spark, sample_tables):
    results = collect_by_id(queries.predicted_languages(spark, sample_tables))
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_documents(sample_tables).to_pylist()
    }
    held_out = [n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2]
    assert [n for n in labels if results[n]["held_out"]] == held_out
    assert np.mean([results[n]["lang_pred"] == labels[n] for n in held_out]) > 0.98


def test_quality_classifier_accuracy_on_held_out_set(spark, sample_tables, quality):
    results = collect_by_id(queries.quality_scores(spark, sample_tables))
    is_correct = [
        results[n]["kept"] == label
        for n, label in quality.items()
        if results[n]["held_out"]
    ]
    assert np.mean(is_correct) > 0.97


def test_compression_bands_keep_good_documents(spark, sample_tables, quality):
    results = collect_by_id(queries.compression_verdicts(spark, sample_tables))
    good_rows = [results[n] for n, label in quality.items() if label]
    assert all(row["kept"] != row["base_failed"] for row in good_rows)


def test_compression_bands_reject_most_bad_documents_missed_by_base_rules(
    spark, sample_tables, quality
):
    results = collect_by_id(queries.compression_verdicts(spark, sample_tables))
    bad_rows = [results[n] for n, label in quality.items() if not label]
    assert np.mean([row["kept"] for row in bad_rows if not row["base_failed"]]) < 0.5
