"""Annotates each document with the spans that contain personal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY, select_texts
from dockflow.llm.personal_data.bootstrap import (
    BootstrapSettings,
    instance_key,
    score_instances,
)
from dockflow.llm.personal_data.mentions import IDENTIFIER_KINDS, find_mentions
from dockflow.llm.staging import stage


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and identifiers in similar contexts.

    The first four kinds are matched by rules and may overlap each other. They seed the search for
    the ``identifier`` kind: a value seen in a high-confidence context is marked wherever it occurs.

    Duplicate rows get the same spans and add no evidence, since only distinct values are counted.

    Args:
        known: Additional seeds in a ``value`` column, such as a few real customer numbers.

    Returns:
        One row per input row: its key and ``spans``, a possibly empty array of ``kind``, ``start``,
        ``end`` (code points, end exclusive) and ``score``, ordered by kind as listed above, then start.
    """
    texts = select_texts(docs)
    mentions = stage(find_mentions(texts))
    rule_matches = mentions.where("by_rule")
    seeds = rule_matches.select("value")
    if known is not None:
        seeds = seeds.unionByName(known.select("value").dropna())

    candidates = mentions.where("valid AND NOT by_rule").select(
        "*", instance_key(F.col("value"))
    )
    discovered = candidates.join(score_instances(mentions, seeds, settings), "instance")
    detections = rule_matches.withColumn("score", F.lit(1.0)).unionByName(
        discovered.drop("instance")
    )

    kind_names = F.lit([kind.name for kind in IDENTIFIER_KINDS])
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("kind", "start", "end", "score"))
    )
    named_spans = F.transform(
        sorted_spans, lambda span: span.withField("kind", kind_names[span["kind"]])
    )
    spans = texts.select(*DOC_KEY).join(
        detections.groupBy(*DOC_KEY).agg(named_spans.alias("spans")), DOC_KEY, "left"
    )
    return spans.withColumn("spans", F.coalesce("spans", F.array()))
