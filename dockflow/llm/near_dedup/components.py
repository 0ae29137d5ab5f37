"""Clusters near-duplicate documents into connected components and keeps the lowest id of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.graph.components import find_connected_components
from dockflow.llm.documents import DOC_KEY, select_text_bytes
from dockflow.llm.near_dedup.confirmation import verify_candidates
from dockflow.llm.near_dedup.settings import SimilaritySettings
from dockflow.llm.near_dedup.signatures import compute_signatures
from dockflow.llm.near_dedup.trees import find_candidate_groups
from dockflow.llm.staging import stage


def find_near_copies(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster documents by Jaccard similarity of their word shingles, ignoring ASCII case.

    Every edge is verified against the full shingle sets, and the threshold is inclusive. Identical
    sets are deduplicated first, so exact duplicates cost no more than a single document. Texts with
    no words never match. Rows that share an id produce one result, for the text with the most
    shingles. Memory usage per task is about 15 times the size of the longest text.

    Returns:
        One row per document, with its key, ``n_shingles``, ``component_id`` (the lowest id in its
        connected component) and ``kept`` (whether that is the document's own id).
    """
    texts = select_text_bytes(docs)
    max_shingles_row = F.max(
        F.struct("n_shingles", "text_hash", "digest", "signature")
    ).alias("row")
    signatures = (
        compute_signatures(texts, similarity.shingle_words)
        .groupBy("doc_id")
        .agg(max_shingles_row)
    )
    documents = stage(signatures.select("doc_id", "row.*"))

    representative = F.min(F.struct(*DOC_KEY, "n_shingles", "signature")).alias("row")
    deduplicated = (
        documents.where("n_shingles > 0").groupBy("digest").agg(representative)
    )
    unique_sets = stage(deduplicated.select("digest", "row.*"))

    edges = verify_candidates(
        find_candidate_groups(unique_sets, similarity), unique_sets, texts, similarity
    )
    labelled = unique_sets.join(
        find_connected_components(edges).toDF("doc_id", "lowest"), "doc_id", "left"
    )
    labels = labelled.select("digest", F.coalesce("lowest", "doc_id").alias("lowest"))
    component_id = F.coalesce("lowest", "doc_id")
    return documents.join(labels, "digest", "left").select(
        *DOC_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )
