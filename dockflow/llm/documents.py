"""Helpers to prepare document rows as operator input and to join operator results back to them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.staging import stage

# The composite key of a document. The hash matters only when different texts share an id.
DOC_KEY = ["doc_id", "text_hash"]

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `DOC_KEY`, ``text`` (null becomes empty) and ``extra_cols`` from rows that have an id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def select_text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like `select_texts`, but with the text as UTF-8 bytes, as the Arrow kernels expect."""
    return select_texts(docs, *extra_cols).withColumn(
        "text", F.col("text").cast("binary")
    )


def join_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each result to its row on `DOC_KEY`, nested in a ``document`` struct to avoid name clashes.

    Rows with the same key are deduplicated, keeping the one whose other columns sort first as JSON.
    """
    dedup_window = Window.partitionBy(*DOC_KEY).orderBy(
        F.to_json(F.col("document").dropFields("text"))
    )
    ranked = _to_keyed_structs(docs).withColumn(
        "repeat", F.row_number().over(dedup_window)
    )
    return results.join(ranked.where("repeat = 1").drop("repeat"), DOC_KEY)


def filter_kept_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, per `DOC_KEY` marked ``kept`` in ``results``.

    Most rows are kept, so this anti-joins on the exceptions: dropped keys and duplicate keys. As
    long as there are few enough of them for Spark to broadcast, no text is shuffled.
    """
    keyed_docs = _to_keyed_structs(docs)
    combined = results.select(*DOC_KEY, "kept", F.lit(0)).union(
        keyed_docs.select(*DOC_KEY, F.lit(False), F.lit(1))
    )
    aggs = F.some("kept").alias("kept"), F.sum("rows").alias("rows")
    key_stats = combined.toDF(*DOC_KEY, "kept", "rows").groupBy(*DOC_KEY).agg(*aggs)
    exception_keys = stage(key_stats.where("NOT kept OR rows > 1"))
    kept_docs = keyed_docs.join(exception_keys, DOC_KEY, "left_anti")
    if not (duplicate_keys := exception_keys.where("kept").select(*DOC_KEY)).isEmpty():
        kept_docs = kept_docs.unionByName(join_documents(duplicate_keys, docs))
    return kept_docs.select("document.*")


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    return select_texts(docs, F.struct("*").alias("document")).drop("text")
