"""Predefined corpus queries, each a function of ``(spark, tables)``.

``tables`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet
tables. Each query applies one operator to all documents and returns digests in place of full texts
and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.classifier.cotraining import classify_quality
from dockflow.llm.exact_dedup import find_exact_copies
from dockflow.llm.language_id import identify_languages, learn_profiles
from dockflow.llm.mixing import cyclic_weights, mix_sources
from dockflow.llm.near_dedup.components import find_near_copies
from dockflow.llm.near_dedup.settings import SimilaritySettings
from dockflow.llm.ngram_scoring import score_documents
from dockflow.llm.packing import pack_documents
from dockflow.llm.personal_data.detection import find_personal_data
from dockflow.llm.personal_data.mentions import CANDIDATE_KIND, RULES
from dockflow.llm.quality_rules import apply_quality_rules, fit_bands
from dockflow.llm.search.index import LexicalIndex
from dockflow.llm.search.ranking import search
from dockflow.llm.substrings.removal import deduplicate_substrings
from dockflow.llm.subwords.codec import decode_documents, encode_documents
from dockflow.llm.subwords.model import PieceModel
from dockflow.llm.tokenizing import tokenizer_file
from dockflow.parallelism import repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def backoff_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's score and perplexity under leave-one-out trigram counts."""
    return score_documents(_read_repartitioned_documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix of up to three epochs."""
    usage = mix_sources(
        _read_documents(spark, tables), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 5-word shingles."""
    return find_near_copies(
        _read_repartitioned_documents(spark, tables), SimilaritySettings(percent=85)
    ).drop("text_hash")


def compression_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's counts, compression ratio and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    docs = _read_repartitioned_documents(spark, tables)
    results = apply_quality_rules(docs, fit_bands(docs))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_copies(_read_documents(spark, tables)).drop("text_hash")


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 25% holdout set."""
    docs = _read_repartitioned_documents(spark, tables)
    predictions = identify_languages(docs, learn_profiles(docs.where(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's personal data spans and their counts by kind."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    rule_spans = F.filter("spans", lambda span: span["kind"] != CANDIDATE_KIND.name)
    return find_personal_data(_read_documents(spark, tables)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_documents(
        _read_repartitioned_documents(spark, tables),
        tokenizer_file(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the holdout labels."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~_is_held_out())
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    scores = classify_quality(_read_repartitioned_documents(spark, tables), labels)
    view_columns = "content_score", "metadata_score"
    return scores.select(
        "doc_id", "score", "kept", *view_columns, _is_held_out().alias("held_out")
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document statistics on repeated 400-byte substrings and the remaining text.

    Fifty words usually take fewer than 400 bytes, so words in repeated 50-word passages are also
    counted.
    """
    n_repeated_words = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicate_substrings(
        _read_documents(spark, tables), passage_words=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    return search(
        LexicalIndex.build(_read_repartitioned_documents(spark, tables)), items, k=50
    )


def piece_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip each document through SentencePiece and hash its token ids and decoded text."""
    model = PieceModel.read(tokenizer_file(SENTENCEPIECE_MODEL_FILE))
    return decode_documents(
        encode_documents(_read_repartitioned_documents(spark, tables), model), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _read_repartitioned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the documents, repartitioned across the cores for operators that run in Python."""
    return repartition_small_scan(_read_documents(spark, tables))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
