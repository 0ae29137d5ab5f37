"""Builds the trie of prefixes shared between conversations.

Texts are read once and never shuffled. A hot key, such as a first turn or a whole conversation that
most others duplicate, becomes one node whose members are counted by map-side partial aggregation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.conversations.prefixes import HALVES, compute_prefix_keys
from dockflow.llm.conversations.rollup import BAND_HEIGHT, NODE, subtree_sums
from dockflow.llm.staging import stage

_ID_BITS_PER_PART = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """The result of `build_trie`. A node is keyed by its ``depth`` and its smallest member id.

    Attributes:
        nodes: One row per node: ``conv_id`` and ``depth``; ``parent_conv_id`` (null for the root);
            ``n_convs``, its member count; ``n_children``; the ``tokens`` of its last turn; and for
            its subtree, itself included, ``n_leaves`` and ``saved_tokens``, the tokens saved by
            processing each node once instead of once per member.
        endings: One row per conversation (``member``): the ``conv_id`` and ``depth`` of its last node.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return `nodes` with ``ends_sha256``, a hash of the sorted, comma-joined ids ending at each.

        The ids are sorted and serialised in chunks of bounded size. Only the hashing, which cannot
        be parallelised, reads all of a node's chunks in one task, and it streams them one at a time.
        """
        chunk_id = F.shiftright("member", _ID_BITS_PER_PART).alias("part")
        members = F.sort_array(F.collect_list("member")).cast("array<string>")
        chunks = self.endings.groupBy(*NODE, chunk_id).agg(
            F.array_join(members, ",").alias("members")
        )
        sorted_chunks = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "part")
        digests = sorted_chunks.mapInArrow(
            _compute_node_digests, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE, "left").fillna(
            hashlib.sha256().hexdigest()
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    band_height: int = BAND_HEIGHT,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, rooted at the empty prefix.

    Turns are compared by ``role`` and ``text``, treating null as empty. Within a ``conv_id`` they
    are ordered by ``turn``, nulls first, with ties broken by a hash of role and text. A duplicate
    row counts as another turn. Rows with a null ``conv_id`` are dropped and other columns are
    ignored. If there are no conversations the trie has no nodes, not even the root.

    Args:
        conversations: A table of ``conv_id``. Conversations without turns end at the root.
        tokens: The cost of a turn, such as a column of token counts. Defaults to its code point count.
        band_height: The maximum number of ancestors that a node is exploded to; see `rollup`.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    tokens = F.zeroifnull(F.length(text) if tokens is None else tokens).cast("long")
    turns = stage(
        _select_with_conv_id(
            turns, "turn", digest.alias("digest"), tokens.alias("tokens")
        )
    )
    conv_ids = _select_with_conv_id(
        turns.limit(0) if conversations is None else conversations
    )

    prefixes = stage(compute_prefix_keys(turns, conv_ids))
    key_cols = ["depth", *HALVES]
    distinct_prefixes = prefixes.groupBy(*key_cols).agg(
        F.min("conv_id").alias("node"),
        F.count("*").alias("n_convs"),
        F.max("tokens").alias("tokens"),
        F.every("is_whole").alias("is_leaf"),
    )
    distinct_prefixes = stage(distinct_prefixes)
    paths = stage(
        prefixes.join(distinct_prefixes, key_cols).select(*NODE, "node", "is_whole")
    )
    endings = (
        paths.where("is_whole").select("conv_id", "node", "depth").toDF("member", *NODE)
    )
    nodes = distinct_prefixes.withColumnRenamed("node", "conv_id")
    return PrefixTrie(_with_subtree_stats(nodes, paths, band_height), endings)


def _select_with_conv_id(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return df.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), *extra_cols
    )


def _with_subtree_stats(
    nodes: DataFrame, paths: DataFrame, band_height: int
) -> DataFrame:
    node_stats = nodes.select(
        *NODE,
        F.col("is_leaf").cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens"),
    )
    subtree_stats = subtree_sums(
        node_stats, paths, nodes.agg(F.max("depth")).first()[0] or 0, band_height
    )

    parents = paths.select("conv_id", F.col("depth") + 1, "node").toDF(
        *NODE, "parent_conv_id"
    )
    nodes = nodes.join(parents, NODE, "left")
    child_counts = (
        nodes.where("depth > 0").groupBy("parent_conv_id", F.col("depth") - 1).count()
    )
    nodes = nodes.join(child_counts.toDF(*NODE, "n_children"), NODE, "left").fillna(
        {"n_children": 0}
    )
    output_cols = (
        "parent_conv_id",
        "n_convs",
        "n_children",
        "tokens",
        "n_leaves",
        "saved_tokens",
    )
    return nodes.join(subtree_stats, NODE).select(*NODE, *output_cols)


def _compute_node_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        columns = (
            [batch[name].to_pylist() for name in (*NODE, "members")]
            for batch in batches
        )
        rows = (row for batch in columns for row in zip(*batch))
        for node, chunks in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256()
            for index, (*_, members) in enumerate(chunks):
                digest.update(f",{members}".encode() if index else members.encode())
            yield *node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], [*NODE, "ends_sha256"]
        )
