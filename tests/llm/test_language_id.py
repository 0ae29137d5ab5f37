from collections import Counter

import pytest
import regex

from dockflow.llm import language_id
from dockflow.llm.language_id import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    documents,
    get_executed_plan,
    make_text,
)

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (n, make_text(150, n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(30)
]
PROFILE_SIZE = 500


def top_ngrams(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    grams = (
        w[i : i + n] for w in words for n in (1, 2, 3, 4) for i in range(len(w) - n + 1)
    )
    counts = Counter(gram for gram in grams if gram != " ")
    return sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (100, make_text(900, 0, "bb"), None),
        (101, None, "aa"),
        (None, "zzz", "zz"),
    ]
    return learn_profiles(
        documents(spark, TRAINING_ROWS + invalid_rows).repartition(4), PROFILE_SIZE
    )


def test_scores_match_out_of_place_distance(spark, profiles):
    texts = [
        make_text(n, 500 + n, lang).upper() for lang in LANGUAGES for n in (3, 20, 400)
    ]
    predictions = collect_by_id(identify_languages(documents(spark, texts), profiles))
    for n, text in enumerate(texts):
        lang, doc_grams = LANGUAGES[n // 3], top_ngrams(text, 400)
        profile = top_ngrams(
            " ".join(row[1] for row in TRAINING_ROWS if row[2] == lang), PROFILE_SIZE
        )
        distance = sum(
            abs(profile.index(g) - r) if g in profile else PROFILE_SIZE
            for r, g in enumerate(doc_grams)
        )
        assert predictions[n]["lang_pred"] == lang
        assert predictions[n]["score"] == pytest.approx(
            1 - distance / (PROFILE_SIZE * len(doc_grams))
        )


def test_handles_edge_cases_and_scores_long_text_in_full(spark, profiles):
    mostly_cc = f"{make_text(3000, 0, 'aa')} {make_text(60_000, 0, 'cc')}"
    texts = [None, "", "12 + 3 😀 \u0301", "это 𠀀", mostly_cc]
    predictions = collect_by_id(identify_languages(documents(spark, texts), profiles))
    assert [predictions[n]["lang_pred"] for n in range(5)] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
    ]
    assert [predictions[n]["score"] for n in range(4)] == [0, 0, 0, 0]


def test_filter_returns_matching_rows_unchanged(spark, profiles):
    bb_rows = [
        (1, make_text(40, 1, "bb"), "wrong"),
        (1, make_text(40, 1, "bb"), "wrong"),
    ]
    other_rows = [
        (2, make_text(40, 2)),
        (3, "это не то"),
        (4, "42"),
        (5, None),
        (None, make_text(40, 1, "bb")),
    ]
    docs = documents(spark, bb_rows + other_rows)
    filtered_df = filter_by_language(docs, profiles)
    assert_same_rows(filtered_df, documents(spark, bb_rows + other_rows[:1]))
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert_same_rows(
        filter_by_language(docs, profiles, wanted=["bb"]), documents(spark, bb_rows)
    )


def test_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["some words", "42"])
    empty_profiles = learn_profiles(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_profiles).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language(docs, empty_profiles).collect()
    ] == [0]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(documents(spark, TRAINING_ROWS), size=20)
