"""Check that every Python-side operator processes a synthetic text of over 20 MB in full."""

from math import log10

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockflow.llm.classifier.features import extract_features
from dockflow.llm.language_id import identify_languages, learn_profiles
from dockflow.llm.near_dedup.components import find_near_copies
from dockflow.llm.ngram_scoring import score_documents
from dockflow.llm.packing import pack_documents
from dockflow.llm.quality_rules import apply_quality_rules
from dockflow.llm.search.index import LexicalIndex
from dockflow.llm.search.ranking import search
from dockflow.llm.staging import stage
from dockflow.llm.substrings.removal import deduplicate_substrings
from dockflow.llm.subwords.codec import decode_documents, encode_documents
from dockflow.llm.subwords.model import PieceModel
from dockflow.llm.tokenizing import tokenizer_file
from dockflow.parallelism import run_concurrently
from tests.helpers import assert_same_rows, make_df
from tests.llm import brute_force
from tests.llm.corpora import documents, make_text

CHAPTER = " ".join(make_text(20_000, 0).split())
CHAPTERS = 170
ENDING = "finis"
NUM_WORDS = 20_000 * CHAPTERS + 1


@pytest.fixture(scope="module")
def book(spark):
    return stage(documents(spark, [" ".join([CHAPTER] * CHAPTERS + [ENDING])]))


def test_operators_do_not_truncate_long_text(spark, book):
    word_bpe_path, piece_bpe_path = map(
        tokenizer_file, ("word_bpe_49k.json", "piece_bpe_32k.model")
    )

    def count_tokens(encode) -> int:
        return CHAPTERS * len(encode(CHAPTER)) + len(encode(ENDING))

    def run_scoring():
        scores = score_documents(book, documents(spark, [ENDING]), order=1)
        n_unseen = NUM_WORDS - 1
        return scores.select("n_unseen", "log10_score"), (
            n_unseen,
            n_unseen * log10(0.4),
        )

    def run_near_dedup():
        shingles = brute_force.shingles(f"{CHAPTER} {CHAPTER} {ENDING}")
        return find_near_copies(book).select("n_shingles"), (len(shingles),)

    def run_quality_rules():
        return apply_quality_rules(book).select("n_words", "n_repeat_words"), (
            NUM_WORDS,
            NUM_WORDS - 1,
        )

    def run_language_id():
        samples = documents(
            spark, [(0, make_text(500, 1, lang), lang) for lang in ("aa", "bb")]
        )
        return identify_languages(book, learn_profiles(samples)).select("lang_pred"), (
            "aa",
        )

    def run_packing():
        tokenizer = Tokenizer.from_file(word_bpe_path)
        n_tokens = count_tokens(
            lambda text: tokenizer.encode(text, add_special_tokens=False)
        )
        return pack_documents(book, word_bpe_path, end_id=1).agg(F.sum("length")), (
            n_tokens + 1,
        )

    def run_features():
        return extract_features(book, ("source",)).select("n_words"), (NUM_WORDS,)

    def run_substring_dedup():
        deduped_df = deduplicate_substrings(book, batches=1)
        return deduped_df.select(F.col("n_bytes") > 20e6, "remaining"), (
            True,
            ENDING.encode(),
        )

    def run_search():
        index = LexicalIndex.build(book.unionByName(documents(spark, [(1, "other")])))
        hits_df = search(
            index, make_df(spark, "item_id bigint, text string", [(7, ENDING)])
        )
        return hits_df.select("item_id", "doc_id"), (7, 0)

    def run_subword_codec():
        model = PieceModel.read(piece_bpe_path)
        decoded_df = decode_documents(encode_documents(book, model), model)
        n_tokens = count_tokens(
            SentencePieceProcessor(model_file=piece_bpe_path).encode
        )
        [digest] = book.select(F.md5("text")).first()
        return decoded_df.select(F.size("ids"), F.md5("text")), (n_tokens, digest)

    def make_check(case):
        def check() -> None:
            result_df, expected_row = case()
            assert_same_rows(result_df, [expected_row])

        return check

    cases = (
        run_scoring,
        run_near_dedup,
        run_quality_rules,
        run_language_id,
        run_packing,
        run_features,
        run_substring_dedup,
        run_search,
        run_subword_codec,
    )
    run_concurrently(spark, *map(make_check, cases))
