"""Tests for PII detection. All addresses and card, phone and account numbers are synthetic."""

import random

import pytest

from dockflow.llm.personal_data.bootstrap import BootstrapSettings
from dockflow.llm.personal_data.detection import find_personal_data
from tests.helpers import make_df
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, make_text


def collect_spans_by_id(spark, texts: list, **options) -> dict[int, list[tuple]]:
    rows_by_id = collect_by_id(find_personal_data(documents(spark, texts), **options))
    return {
        n: [tuple(span.values())[:3] for span in row["spans"]]
        for n, row in rows_by_id.items()
    }


def discover_identifiers(spark, texts: list, **options) -> list[str]:
    doc_spans = collect_spans_by_id(spark, texts, **options).items()
    return sorted(
        texts[n][start:end]
        for n, spans in doc_spans
        for kind, start, end in spans
        if kind == "identifier"
    )


def test_rule_spans_match_reference_regexes(spark):
    fragments = [
        *"0123456789 ..--++@@()é😀\n",
        "a.b",
        "255.",
        "256",
        "4111 1111 1111 1111",
    ]
    fragments += ["x@y.z", "+49 30"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 21 + "1.2.3.4",
    ]
    texts += ["+1 (555) 010-9999 4111111111111111@example.org", "4111-1111-1111-1112"]
    actual = collect_spans_by_id(spark, texts)
    expected = [brute_force.find_rule_spans(text) for text in texts]
    assert [
        [s for s in actual[n] if s[0] != "identifier"] for n in range(len(texts))
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_runs_do_not_cause_stack_overflow_or_excessive_backtracking(spark):
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 100_000,
        "+1" + " " * 300_000,
        "a." * 100_000,
    ]
    texts = [f"{run}; me@example.org" for run in runs]
    texts += ["a@b" + ".c" * 100_000, "1.1.1.1; " * 20_000]
    actual = collect_spans_by_id(spark, texts)
    assert [actual[n] for n in range(5)] == [
        [("email", len(r) + 2, len(r) + 16)] for r in runs
    ]
    assert actual[5] == [("email", 0, 200_003)]
    assert actual[6] == [("ip", 9 * n, 9 * n + 7) for n in range(20_000)]


def test_trusted_contexts_discover_identifiers_iteratively(spark):
    handles = [f"@walker{n}00" for n in range(60)]
    texts = [f"Write to user{n}@example.org {make_text(3, n)}" for n in range(900)]
    texts += [f"Write to {handle} please. Or ping {handle} there" for handle in handles]
    texts += [
        "Just ping ZX-48213-K now",
        "ZX-48213-K, again",
        "Write to nobody",
        make_text(200, 0),
    ]
    texts += [f"Order 2024-{n:04} shipped" for n in range(50)] + [
        "Order a@example.org shipped"
    ]
    assert discover_identifiers(
        spark, texts, settings=BootstrapSettings(passes=1)
    ) == sorted(handles * 2)
    assert discover_identifiers(spark, texts) == sorted([*handles, "ZX-48213-K"] * 2)


def test_half_unlabeled_context_is_trusted_unless_it_has_negative_examples(spark):
    national_numbers = [f"030 555{n:04}" for n in range(40)]
    texts = [
        f"{context} +49 30 556{n:04}"
        for context in ("phone:", "the")
        for n in range(40)
    ]
    texts += [f"phone: {number}" for number in national_numbers]
    texts += [
        f"the {value}" for n in range(40) for value in (f"ISO-90{n:02}", 1980 + n)
    ]
    assert discover_identifiers(spark, texts) == national_numbers


def test_every_negative_example_lowers_context_score(spark):
    texts = [f"the user{n}@example.org" for n in range(20)] + ["the ISO-27001"]
    assert discover_identifiers(spark, texts) == ["ISO-27001"]
    assert discover_identifiers(spark, texts + [f"the {n}" for n in range(5000)]) == []


def test_contexts_use_whole_words_regardless_of_length_or_distance(spark):
    context = "a" + "x" * 60
    other_context = "b" + "x" * 60
    texts = [f"{context} user{n}@example.org {'z' * n}" for n in range(1, 31)]
    texts += [f"{context}{' ' * 100}AC-1001 so", f"{other_context} AC-1002 so"]
    assert discover_identifiers(spark, texts) == ["AC-1001"]


def test_context_trust_threshold_is_inclusive(spark):
    texts = [
        f"to {value}" for value in ("a@b.cd", "b@b.cd", "c@b.cd", "1999", "AC-1001")
    ]
    for threshold, expected in (0.75, ["AC-1001"]), (0.7500001, []):
        assert (
            discover_identifiers(
                spark, texts, settings=BootstrapSettings(1, threshold, doubt=0)
            )
            == expected
        )


def test_bootstrap_scores_match_brute_force(spark):
    rng, mentions = random.Random(0), []
    templates = {"seed": "u{}@example.org", "valid": "ac-10{:02}", "invalid": "19{:02}"}
    for _ in range(900):
        words = tuple(rng.choices("abcdefgh", k=4))
        [status] = rng.choices(
            list(templates), [9 - "abcdefgh".index(words[1]), 2, words[1] > "c"]
        )
        mentions.append(
            (words[:2], templates[status].format(rng.randrange(99)), words[2:], status)
        )
    texts = [" ".join([*left, value, *right]) for left, value, right, _ in mentions]
    actual = collect_by_id(
        find_personal_data(documents(spark, texts), settings=BootstrapSettings(3, 0.85))
    )
    scores = {
        mentions[n][1]: span["score"]
        for n, row in actual.items()
        for span in row["spans"]
    }
    assert scores == pytest.approx(brute_force.bootstrapped_scores(mentions, 3, 0.85))
    assert len(set(scores.values())) > 2 and len(scores) < len({m[1] for m in mentions})


def test_known_values_seed_bootstrap_and_duplicates_add_no_evidence(spark):
    accounts = [f"AC{n:05}" for n in range(31)]
    texts = [f"account {account} was opened" for account in accounts]
    texts += ["see me@example.org here"] * 100 + ["see ISO-27001 here"]
    known_df = make_df(
        spark, "value string", [(value,) for value in [*accounts[:30], None]]
    )
    assert discover_identifiers(spark, texts, known=known_df) == accounts


def test_duplicate_rows_each_get_their_own_spans(spark):
    rows = [(1, "é a@b.cd"), (1, "é a@b.cd"), (1, "10.0.0.1"), (None, "a@b.cd")]
    actual = find_personal_data(documents(spark, rows)).collect()
    spans = sorted([tuple(span)[:3] for span in row.spans] for row in actual)
    assert spans == [[("email", 2, 8)], [("email", 2, 8)], [("ip", 0, 8)]]
