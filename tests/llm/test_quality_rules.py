import base64
import random
from string import ascii_lowercase

import numpy as np

from dockflow.llm.quality_rules import QualityRules, apply_quality_rules, fit_bands
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    get_executed_plan,
    make_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_encoded_noise(num_words: int) -> str:
    """Generate words of Base85-encoded random bytes."""
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
    )


def make_random_words(alphabet: str, num_words: int) -> str:
    """Generate words of random characters from the given alphabet."""
    rng = random.Random(num_words)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 12))) for _ in range(num_words)
    )


def make_symbol_spam(num_words: int, seed: int) -> str:
    """Generate spam text with a run of symbols after every word."""
    rng = random.Random(seed)
    return " ".join(
        word + 3 * rng.choice("#*$%&") for word in make_text(num_words, seed).split()
    )


def listing(num_lines: int) -> str:
    """Generate log lines with no repeated word 5-grams."""
    return "\n".join(
        f"/var/lib/service/cache/objects/entry.lock {n}" for n in range(num_lines)
    )


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n\n \n#<|>",
        "a b c d e x a b c d e",
        "a b c",
        "d e a b c",
    ]
    texts += [f"{make_text(50, n)}\n{make_text(n, n)}" for n in range(40)]
    results = apply_quality_rules(documents(spark, texts))
    expected = [
        (n, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        for n, counts in enumerate(map(brute_force.quality_counts, texts))
    ]
    assert_same_rows(results.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert "Exchange" not in get_executed_plan(results)


def test_rejects_low_quality_text_with_expected_reason_and_keeps_prose(spark):
    cases = [
        ("too few words here", "few_words"),
        ("spam " * 50, "repeated_words"),
        (listing(20), "repetitive"),
        (listing(5000), "repetitive"),
        (make_encoded_noise(20), "incompressible"),
        (make_encoded_noise(5000), "incompressible"),
        (f"{make_encoded_noise(200)}\n{listing(150)}", "odd_chunks"),
        (f"{make_text(3000, 0)} {make_encoded_noise(40)}", None),
        *((make_text(num_words, 1), None) for num_words in (10, 30, 100, 1000, 50_000)),
    ]
    results = collect_by_id(
        apply_quality_rules(documents(spark, [text for text, _ in cases]))
    )
    actual = [(results[n]["reason"], results[n]["kept"]) for n in range(len(cases))]
    assert actual == [(reason, reason is None) for _, reason in cases]


def test_random_letters_and_hex_are_incompressible(spark):
    alphabets = ascii_lowercase, "0123456789abcdef"
    texts = [
        make_random_words(alphabet, num_words)
        for alphabet in alphabets
        for num_words in (600, 6000, 60_000)
    ]
    results = apply_quality_rules(documents(spark, texts))
    assert [row.reason for row in results.collect()] == ["incompressible"] * len(texts)


def test_fitted_bands_reject_spam_and_short_noise_and_keep_prose_despite_near_duplicates(
    spark,
):
    good_texts = [make_text(round(100 * 1.005**n), n) for n in range(600)]
    good_texts += [mutate_text(good_texts[300], 1, seed) for seed in range(300)]
    bad_texts = [
        make_symbol_spam(num_words, num_words) for num_words in range(300, 1000, 50)
    ]
    bad_texts += [
        make_random_words(ascii_lowercase, 100),
        make_random_words("0123456789abcdef", 120),
    ]
    docs = documents(spark, good_texts + bad_texts)
    results = collect_by_id(apply_quality_rules(docs, fit_bands(docs)))
    assert {n for n, row in results.items() if row["kept"]} == set(
        range(len(good_texts))
    )


def test_rejection_reasons_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *(make_text(10 + 7 * n, n) for n in range(150))]
    texts += [
        f"{make_text(300, n)} {make_encoded_noise(4 * n)}\n{listing(n * (n % 4))}"
        for n in range(1, 40)
    ]
    texts += [make_symbol_spam(20 * n, n) for n in range(1, 20)]
    texts += [
        f"{make_encoded_noise(num_words)}\n{listing(150)}"
        for num_words in range(120, 220, 20)
    ]
    rules = fit_bands(documents(spark, texts))
    reasons = [brute_force.quality_verdict(text, rules.bands) for text in texts]
    results = apply_quality_rules(documents(spark, texts), rules)
    assert_same_rows(results.select("doc_id", "reason"), enumerate(reasons))
    assert len(set(reasons)) == 6


def test_spam_is_rejected_in_sparse_length_buckets(spark):
    base_texts = [make_text(round(200 * 1.005**n), n) for n in range(300)]
    spam = make_symbol_spam(900, 0)
    min_ratios = []
    for num_similar_length in (0, 28, 29, 30):
        docs = documents(
            spark,
            [
                spam,
                *base_texts,
                *(make_text(1400, -n) for n in range(num_similar_length)),
            ],
        )
        result = collect_by_id(apply_quality_rules(docs, fit_bands(docs)))[0]
        assert result["ratio"] > QualityRules().band(result["n_bytes"])[0]
        assert result["reason"] == "repetitive"
        min_ratios.append(result["min_ratio"])
    assert np.ptp(min_ratios[1:]) < 0.001


def test_duplicate_texts_do_not_narrow_bands(spark):
    distinct_texts = [make_text(100, n) for n in range(5)]
    assert fit_bands(documents(spark, distinct_texts * 40)) == fit_bands(
        documents(spark, distinct_texts)
    )
    assert fit_bands(documents(spark, distinct_texts[:1] * 200)) == QualityRules()


def test_threshold_is_inclusive_and_duplicate_rows_are_each_evaluated(spark):
    rows = [
        (1, "one two three"),
        (1, "one two three"),
        (2, "one two"),
        (None, "one two three"),
    ]
    results = apply_quality_rules(documents(spark, rows), QualityRules(min_words=3))
    assert_same_rows(
        results.select("doc_id", "kept"), [(1, True), (1, True), (2, False)]
    )
