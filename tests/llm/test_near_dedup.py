import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm.documents import select_text_bytes
from dockflow.llm.near_dedup.components import find_near_copies
from dockflow.llm.near_dedup.regrouping import regroup_candidates
from dockflow.llm.near_dedup.settings import SimilaritySettings
from dockflow.llm.near_dedup.signatures import compute_signatures
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    make_text,
)


def assert_matches_brute_force(
    spark, texts: list, settings: SimilaritySettings
) -> list[int]:
    labels = brute_force.connected_components(texts, settings.percent)
    shingle_counts = [len(brute_force.shingles(text)) for text in texts]
    expected = [
        (n, shingle_counts[n], label, n == label) for n, label in enumerate(labels)
    ]
    actual = find_near_copies(documents(spark, texts), settings)
    assert_same_rows(actual.drop("text_hash"), expected)
    return labels


def make_near_duplicates(num_variants: int, seed: int) -> list[str]:
    """Return a base text and variants derived by replacing, deleting, inserting or truncating words."""
    rng = random.Random(seed)
    texts = [make_text(120, seed)]
    for _ in range(num_variants):
        words = rng.choice([texts[0], rng.choice(texts)]).split()
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        texts.append(" ".join(words[: len(words) - rng.choice([0, 0, 3, 9])]))
    return texts


def get_regrouped_pairs(spark, texts: list[str], percent: int) -> set[tuple[int, int]]:
    """Return the candidate pairs that remain after regrouping with the first text as the centre."""
    zero = F.lit(0).cast("long")
    columns = {"part": zero, "site": zero, "is_centre": F.col("doc_id") == 0}
    group_df = (
        select_text_bytes(documents(spark, texts)).withColumns(columns).repartition(1)
    )
    groups = defaultdict(list)
    for member in (
        regroup_candidates(group_df, SimilaritySettings(percent))
        .orderBy("doc_id")
        .collect()
    ):
        groups[member.site].append(member)
    pairs = (pair for members in groups.values() for pair in combinations(members, 2))
    return {(a.doc_id, b.doc_id) for a, b in pairs if a.is_host or b.is_host}


def test_threshold_pairs_transitive_chains_and_edge_case_texts(spark):
    def make_numbered_text(prefix: str, start: int, num_shingles: int) -> str:
        return " ".join(f"{prefix}w{n}" for n in range(start, start + num_shingles + 4))

    on_threshold = [
        make_numbered_text(f"on{n}", 0, size) for n in range(60) for size in (100, 85)
    ]
    just_below = [
        make_numbered_text(f"below{n}", 0, size)
        for n in range(20)
        for size in (100, 84)
    ]
    chain = [
        make_numbered_text("chain", 7 * (step * 11 % 30), 100) for step in range(30)
    ]
    texts = [
        *on_threshold,
        *just_below,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
    ]
    labels = assert_matches_brute_force(spark, texts, SimilaritySettings(percent=85))
    assert [len(set(labels[a:b])) for a, b in ((0, 120), (120, 160), (160, 190))] == [
        60,
        40,
        1,
    ]


def test_finds_all_matches_in_clusters_spanning_many_blocks(spark):
    original = make_text(200, 1)
    passage = make_text(100, 2)
    cluster = [mutate_text(original, 1 + seed % 5, seed) for seed in range(150)]
    variants = [
        mutate_text(text, 2, 1000 + seed) for seed, text in enumerate(cluster[:60])
    ]
    shared_prefix_texts = [
        f"{passage} {make_text(25, seed)}" for seed in range(10, 110)
    ]
    texts = [
        *cluster,
        *variants,
        *shared_prefix_texts,
        mutate_text(shared_prefix_texts[5], 1, 0),
        *[original] * 50,
    ]
    assert_matches_brute_force(
        spark, texts, SimilaritySettings(percent=85, leaf_size=8, block_documents=25)
    )


def test_finds_match_across_cluster_boundary(spark):
    settings = SimilaritySettings(percent=85, leaf_size=4)
    words = make_text(204, 1).split()
    pair = [" ".join(words), " ".join(words[:176])]
    pages = [f"{pair[0]} {make_text(65, seed)}" for seed in range(2, 400)]
    rows_by_id = collect_by_id(
        compute_signatures(
            select_text_bytes(documents(spark, pages + pair)), settings.shingle_words
        )
    )
    *page_signatures, inner, outer = (
        np.frombuffer(rows_by_id[n]["signature"], "<u2") for n in sorted(rows_by_id)
    )

    # Whichever of these pages becomes a node's pivot, its cluster includes only one text of the pair.
    pivots = [
        page
        for page, signature in zip(pages, page_signatures)
        if sum(signature == inner) >= settings.min_agreement > sum(signature == outer)
    ]
    labels = assert_matches_brute_force(spark, pivots + pair, settings)
    assert len(pivots) > 100 and labels[-2:] == [len(pivots)] * 2


@pytest.mark.parametrize("percent, centre", [(85, 0), (80, 7), (60, 150)])
def test_regrouping_preserves_edges_not_covered_by_centre(spark, percent, centre):
    texts = make_near_duplicates(300, seed=percent)
    texts.insert(0, texts.pop(centre))
    pairs = combinations(enumerate(map(brute_force.shingles, texts)), 2)
    edges = {
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    }
    centre_cluster = {0} | {j for i, j in edges if i == 0}
    required_edges = {edge for edge in edges if not centre_cluster.issuperset(edge)}
    assert set() < required_edges <= get_regrouped_pairs(spark, texts, percent)


def test_regrouping_separates_pages_sharing_a_template(spark):
    pages = [mutate_text(make_text(150, 1), 5, seed) for seed in range(1000)]
    pairs = get_regrouped_pairs(spark, [*pages, mutate_text(pages[7], 1, 1000)], 85)
    assert (7, 1000) in pairs and len(pairs) < len(pages)


@pytest.mark.parametrize("regroupings", [0, 2])
def test_components_are_exact_for_large_near_threshold_clusters(spark, regroupings):
    texts = make_near_duplicates(250, seed=1)
    variant = mutate_text(texts[0], 4, 0)
    texts += [mutate_text(variant, 1, seed) for seed in range(1, 60)]
    settings = SimilaritySettings(85, block_documents=15, regroupings=regroupings)
    assert_matches_brute_force(spark, texts, settings)


def test_long_texts_are_compared_without_truncation(spark):
    prefix = make_text(30_000, 1)
    suffix = make_text(10_000, 2)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {make_text(10_000, 3)}",
        mutate_text(f"{prefix} {suffix}", 300, 0),
    ]
    assert assert_matches_brute_force(
        spark, texts, SimilaritySettings(block_shingles=1000)
    ) == [0, 1, 0]


def test_returns_one_row_per_doc_id(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b c d e f"),
        (2, "A B"),
        (None, "a b"),
        (3, "a\nB"),
    ]
    actual = find_near_copies(documents(spark, rows)).drop("text_hash")
    assert_same_rows(actual, [(1, 1, 1, True), (2, 2, 2, True), (3, 1, 1, False)])


def test_higher_recall_requires_more_trees():
    assert SimilaritySettings(percent=100).trees == 1
    assert (
        SimilaritySettings(recall=0.9).trees
        < SimilaritySettings().trees
        < SimilaritySettings(recall=0.99999).trees
    )
    with pytest.raises(ValueError):
        SimilaritySettings(recall=1)
