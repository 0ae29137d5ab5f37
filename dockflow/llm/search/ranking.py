"""Rank all indexed documents for each query in a table of queries.

::

    query_terms  (item_id, term)
    postings     (segment, term, list)           index.postings SEMI JOIN query_terms
    terms        (block, term, weight, items)    query_terms JOIN (postings GROUP BY term)
    winners      (item_id, doc_id, score)        postings JOIN terms, top k per shard and block
    ranking      (item_id, rank, doc_id, score)  top k winners across all shards

Term weights and length normalisation use corpus-wide statistics, so scores do not depend on the
sharding. Each task holds the posting lists for one block of queries in one shard of segments, and
both are bounded in size.

With many shards, the search runs in two waves. The first covers about the square root of the shard
count, and its k-th best score becomes the query's minimum score (*floor*) in the remaining shards.
Those shards then create fewer accumulators and together return about as many results as the first
wave, rather than k each.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.kernels import arrays, varints
from dockflow.llm.search.accumulators import QueryEvaluator, PostingList
from dockflow.llm.search.index import LexicalIndex, extract_terms
from dockflow.llm.staging import stage

_WINNERS = "shard long, item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integers, so results do not depend on summation order.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has weight
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. In a document of ``n`` terms where it occurs
    ``tf`` times, it contributes ``w * (10**9 * tf // (1000 * tf + k1_tenths * m))``, where
    ``m = 100 - b_percent + b_percent * n * N // L``.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be 0 to 100"
            )


@dataclass(frozen=True)
class TaskSizes:
    """Settings for partitioning the search into tasks. They do not affect the results.

    Attributes:
        shard_terms: Target number of term occurrences in the documents of a shard.
        block_terms: Target number of distinct (query, term) pairs in a block.
        fan_in: Maximum number of shards whose results are merged by one task.
        first_wave: Minimum number of shards searched before the score floors are computed.
    """

    shard_terms: int = 8_000_000
    block_terms: int = 200_000
    fan_in: int = 1000
    first_wave: int = 32


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 50,
    bm25: Bm25 = Bm25(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return the top ``k`` documents for each query, given as an integer ``item_id`` and a ``text``.

    Query terms are deduplicated, and rows with the same ``item_id`` form one query. Only documents
    with a positive score are ranked, so a query with no id or no terms, or against an empty index,
    returns no rows. Ties are broken by ascending ``doc_id``.

    Returns:
        ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    if k < 1 or sizes.fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    totals = (
        F.count("*"),
        F.zeroifnull(F.sum("n_documents")),
        F.zeroifnull(F.sum("n_terms")),
    )
    n_segments, n_documents, n_terms = index.segments.agg(*totals).first()
    n_cores = index.spark.sparkContext.defaultParallelism
    n_shards = max(ceil(n_terms / sizes.shard_terms), min(n_segments, n_cores), 1)

    term_column = F.explode(extract_terms(F.col("text").cast("string"))).alias("term")
    query_terms = stage(
        queries.select(F.col("item_id").cast("long"), term_column).dropna().distinct()
    )
    n_blocks = max(ceil(query_terms.count() / sizes.block_terms), 1)
    postings = stage(
        index.postings.join(query_terms.select("term").distinct(), "term", "left_semi")
    )
    segment_blocks = index.segments.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def evaluate_block(
        key: tuple, shard_postings: pa.Table, segments: pa.Table
    ) -> pa.Table:
        lengths = pc.list_flatten(segments["lengths"]).to_numpy()
        # Use Python integers, because the product can overflow 64 bits on a very large corpus.
        scaled_lengths = (
            lengths.astype(object) * (bm25.b_percent * n_documents) // max(n_terms, 1)
        )
        length_norms = bm25.k1_tenths * (
            100 - bm25.b_percent + scaled_lengths.astype(np.int64)
        )
        winners = _search_shard(shard_postings, segments, length_norms, k)
        return pa.table(
            [pa.repeat(key[0], len(winners)), *winners.T], _WINNERS.split()[::2]
        )

    def search_wave(shard_filter: Column, terms_with_floors: DataFrame) -> DataFrame:
        terms = stage(
            _compute_term_weights(terms_with_floors, postings, n_documents, n_blocks)
        )
        shard = F.pmod(F.xxhash64("segment"), F.lit(n_shards))
        grouped_postings, grouped_segments = (
            rows.withColumn("shard", shard)
            .where(shard_filter)
            .groupBy("shard", "block")
            for rows in (postings.drop("df").join(terms, "term"), segment_blocks)
        )
        return grouped_postings.cogroup(grouped_segments).applyInArrow(
            evaluate_block, _WINNERS
        )

    first_wave_size = max(isqrt(n_shards), sizes.first_wave)
    winners = search_wave(
        F.col("shard") < first_wave_size,
        query_terms.withColumn("floor", F.lit(0).cast("long")),
    )
    if n_shards > first_wave_size:
        first_wave_top_k = stage(_merged(winners, k, first_wave_size, sizes.fan_in))
        floors = first_wave_top_k.where(F.col("rank") == k).select(
            "item_id", F.col("score").alias("floor")
        )
        terms_with_floors = query_terms.join(floors, "item_id", "left").fillna(
            {"floor": 0}
        )
        winners = search_wave(
            F.col("shard") >= first_wave_size, terms_with_floors
        ).unionByName(first_wave_top_k.drop("rank"))
    return _merged(winners, k, n_shards, sizes.fan_in).select(
        "item_id", "rank", "doc_id", "score"
    )


def _compute_term_weights(
    query_terms: DataFrame, postings: DataFrame, documents: int, n_blocks: int
) -> DataFrame:
    weight = F.floor(1000 * F.ln((2 * documents + 2) / (2 * F.sum("df") + 1))).alias(
        "weight"
    )
    weights = postings.groupBy("term").agg(weight).where("weight > 0")
    block = F.pmod(F.hash("item_id"), F.lit(n_blocks)).alias("block")
    items = F.collect_list(F.array("item_id", "floor")).alias("items")
    return query_terms.groupBy(block, "term").agg(items).join(weights, "term")


def _search_shard(
    postings: pa.Table, segments: pa.Table, length_norms: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's top k documents in a shard as ``(item_id, doc_id, score)`` rows.

    Internally, documents are numbered consecutively across the shard's segments.
    """
    segment_indices = pc.index_in(
        postings["segment"], segments["segment"].combine_chunks()
    )
    rarest_first = [
        ("weight", "descending"),
        ("term", "ascending"),
        ("place", "ascending"),
    ]
    postings = postings.append_column("place", segment_indices).sort_by(rarest_first)
    segment_offsets = arrays.lengths_to_offsets(
        pc.list_value_length(segments["doc_ids"]).to_numpy()
    )
    doc_ids = pc.list_flatten(segments["doc_ids"]).to_numpy()

    evaluator = QueryEvaluator(len(doc_ids))
    winners = [np.empty((0, 3), np.int64)]
    for (item_id, floor), posting_lists in _merge_posting_lists(
        postings, segment_offsets, length_norms
    ).items():
        candidates, scores = evaluator.contenders(posting_lists, k, floor)
        top_k = np.lexsort((doc_ids[candidates], -scores))[:k]
        columns = (
            np.full(len(top_k), item_id),
            doc_ids[candidates[top_k]],
            scores[top_k],
        )
        winners.append(np.column_stack(columns))
    return np.concatenate(winners)


def _merge_posting_lists(
    postings: pa.Table, segment_offsets: np.ndarray, length_norms: np.ndarray
) -> dict[tuple[int, int], list[PostingList]]:
    """Merge each term's per-segment posting lists into one, shared by all queries with that term."""
    documents, offsets = varints.unpack_sorted(postings["documents"])
    documents += np.repeat(
        segment_offsets[postings["place"].to_numpy()], np.diff(offsets)
    )
    counts = varints.unpack(postings["counts"])[0]
    term_ids = pc.dictionary_encode(
        postings["term"].combine_chunks()
    ).indices.to_numpy()

    lists_by_query = defaultdict(list)
    for start, end in pairwise(arrays.find_run_offsets(term_ids).tolist()):
        term_docs, tf = (
            values[offsets[start] : offsets[end]] for values in (documents, counts)
        )
        scores = postings["weight"][start].as_py() * (
            10**9 * tf // (1000 * tf + length_norms[term_docs])
        )
        if max_score := scores.max():
            posting_list = PostingList(
                term_docs[scores > 0], scores[scores > 0], max_score
            )
            for item_id, floor in postings["items"][start].as_py():
                lists_by_query[item_id, floor].append(posting_list)
    return lists_by_query


def _merged(winners: DataFrame, k: int, shards: int, fan_in: int) -> DataFrame:
    while shards > fan_in:
        shards = ceil(shards / fan_in)
        winners = _rank_top_k(
            winners.withColumn("shard", F.col("shard") % shards), k, "shard"
        )
    return _rank_top_k(winners, k)


def _rank_top_k(winners: DataFrame, k: int, *partition_columns: str) -> DataFrame:
    window = Window.partitionBy("item_id", *partition_columns).orderBy(
        F.desc("score"), "doc_id"
    )
    return winners.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )
