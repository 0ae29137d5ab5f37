"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams by rank. A document is assigned the
language whose profile has the smallest out-of-place distance to its own.

N-grams are one to four characters long and come from a single lowercased, space-padded word. Each
is packed into a 64-bit integer, with the first character in the highest 16 bits. Memory usage per
task is about 20 times the size of the longest text.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY, select_text_bytes, select_texts
from dockflow.llm.kernels import arrays
from dockflow.llm.staging import stage
from dockflow.sources.tables import create_local_dataframe

UNDETERMINED = "und"
PROFILE_SIZE = 3000
DOCUMENT_NGRAMS = 400
# Profiles are sent to every task, so the number of languages is capped.
MAX_LANGUAGES = 1000

_BLANK = ord(" ")
_SHIFTS = (0, 16, 32, 48)
_COUNTS_PER_TASK = 1_000_000

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as an inverted index from n-gram to per-language rank.

    Attributes:
        languages: The sorted names of the learned languages.
        size: The maximum number of n-grams per profile, and the penalty for a missing n-gram.
        ngrams: The sorted union of all profiles' n-grams.
        entries, bounds: A ragged array with the ``(language index, rank)`` pairs of each n-gram.
    """

    languages: list[str]
    size: int
    ngrams: np.ndarray
    entries: np.ndarray
    bounds: np.ndarray

    def closest(self, doc_profile: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max_distance``."""
        indices = np.minimum(
            np.searchsorted(self.ngrams, doc_profile), len(self.ngrams) - 1
        )
        matched_ranks = np.flatnonzero(self.ngrams[indices] == doc_profile)
        entries, offsets = arrays.take_rows(
            self.entries, self.bounds, indices[matched_ranks]
        )
        rank_distance = np.abs(
            entries[:, 1] - np.repeat(matched_ranks, np.diff(offsets))
        )
        similarity = np.maximum(self.size - rank_distance, 0)
        scores = np.bincount(entries[:, 0], similarity, len(self.languages))
        return self.languages[scores.argmax()], scores.max() / (
            self.size * len(doc_profile)
        )


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Count and rank n-grams per language, using all documents with a non-null ``lang``.

    Duplicate rows are counted every time they occur. Frequency ties are broken by the n-gram's
    packed integer value.
    """
    alphabet = _build_alphabet()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, NgramCounts] = {}
        for batch in arrays.rebatch_by_bytes(batches):
            texts_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                counts = _count_ngrams(
                    b" ".join(texts).decode(errors="replace"), alphabet
                )
                totals[lang] = (
                    _merge_counts(totals[lang], counts) if lang in totals else counts
                )
            if sum(len(ngrams) for ngrams, _ in totals.values()) > _COUNTS_PER_TASK:
                yield from _flush_counts(totals)
        yield from _flush_counts(totals)

    labelled = select_text_bytes(docs, F.col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    partial_counts = labelled.select("lang", "text").mapInArrow(
        count_partition, "lang string, ngram long, n long"
    )
    top_ngrams = _rank_top_ngrams(
        stage(partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))), size
    )
    languages, lang_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams = top_ngrams["ngram"].to_numpy()
    offsets = arrays.find_run_offsets(ngrams)
    entries = np.column_stack([lang_indices, top_ngrams["rank"].to_numpy() - 1]).astype(
        np.int32
    )
    return LanguageProfiles(
        languages.tolist(), size, ngrams[offsets[:-1]], entries, offsets
    )


def predict_language(
    text: Column, profiles: LanguageProfiles, max_ngrams: int = DOCUMENT_NGRAMS
) -> Column:
    """Return a struct with the full text's language (``lang_pred``) and a ``score`` from 0 to 1.

    The result is `UNDETERMINED` with a score of 0 if the text is null or has no letters, or if no
    languages were learned. Ties go to the language whose name sorts first.
    """
    alphabet = _build_alphabet()

    def predict_text(text: bytes | None) -> tuple[str, float]:
        decoded = (text or b"").decode(errors="replace")
        if not profiles.languages or not any(map(str.isalpha, decoded)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(decoded, alphabet)
        return profiles.closest(ngrams[np.lexsort((ngrams, -counts))[:max_ngrams]])

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([predict_text(text.as_py()) for text in texts], result_type)

    return predict_batch(text.cast("binary"))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's key with the ``lang_pred`` and ``score`` from `predict_language`.

    Duplicate rows are preserved.
    """
    prediction = predict_language(F.col("text"), profiles).alias("found")
    return select_texts(docs).select(*DOC_KEY, prediction).select(*DOC_KEY, "found.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.2,
    wanted: Iterable[str] | None = None,
) -> DataFrame:
    """Filter to rows in the ``wanted`` languages, preserving all columns and without a shuffle.

    ``wanted`` defaults to all learned languages, and ``min_score`` rejects texts that match none of
    them well. If no languages were learned, only texts without letters can be rejected.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(F.col("text"), profiles)
    is_wanted = prediction["lang_pred"].isin(
        *(profiles.languages if wanted is None else wanted)
    )
    return docs.where(is_wanted & (prediction["score"] > min_score))


def _rank_top_ngrams(counts: DataFrame, size: int) -> pa.Table:
    """Return the top ``size`` n-grams per language with their ``rank``, sorted by n-gram.

    A log-scale histogram of the counts gives an approximate frequency cutoff per language, so the
    long tail of rare n-grams is filtered out before a single task ranks that language.
    """
    histogram = counts.groupBy("lang", F.floor(8 * F.log2("n")))
    histogram = histogram.agg(F.count("*").alias("ngrams"), F.min("n").alias("least"))
    running_total = F.sum("ngrams").over(
        Window.partitionBy("lang").orderBy(F.desc("least"))
    )
    top_bins = histogram.withColumn("above", running_total - F.col("ngrams")).where(
        F.col("above") < size
    )
    cutoffs = top_bins.groupBy("lang").agg(F.min("least")).take(MAX_LANGUAGES + 1)
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    cutoffs = create_local_dataframe(
        counts.sparkSession, cutoffs, "lang string, least long"
    )
    frequent = counts.join(F.broadcast(cutoffs), "lang").where("n >= least")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    ranked = frequent.select("lang", "ngram", rank.alias("rank")).where(
        F.col("rank") <= size
    )
    return ranked.toArrow().sort_by("ngram")


@cache
def _build_alphabet() -> np.ndarray:
    """Build a lookup table from Unicode code point to 16-bit character code.

    Letters and marks map to their lowercase form, and everything else to a space. Letters above
    U+FFFF share the 2,048 surrogate codes. Only the first four Unicode planes contain letters.
    """
    codes = np.full(4 << 16, _BLANK, np.uint16)
    for code_point in range(len(codes)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            codes[code_point] = lower if lower <= 0xFFFF else 0xD800 + lower % 2048
    return codes


def _count_ngrams(text: str, alphabet: np.ndarray) -> NgramCounts:
    """Count n-grams with a single sort of the 4-character windows; shorter n-grams are prefixes."""
    codes = alphabet.take(
        np.frombuffer(f" {text}    ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    windows = np.sort(
        np.ndarray(len(codes) - 3, "<i8", codes[::-1].astype("<u2"), strides=(2,))
    )
    run_offsets = arrays.find_run_offsets(windows)
    windows = windows[run_offsets[:-1]]
    cumulative_counts = run_offsets
    _, third, second, first = (windows.view("<u2").reshape(-1, 4) != _BLANK).T
    single_word_masks = (second & third, second, first | second, first)

    ngrams, counts = [], []
    for shift, is_valid in zip(_SHIFTS, single_word_masks):
        prefixes = windows >> shift << shift
        run_offsets = arrays.find_run_offsets(prefixes)
        is_valid_run = is_valid[run_offsets[:-1]]
        ngrams.append(prefixes[run_offsets[:-1][is_valid_run]])
        counts.append(np.diff(cumulative_counts[run_offsets])[is_valid_run])
    return np.concatenate(ngrams), np.concatenate(counts)


def _merge_counts(*partial_counts: NgramCounts) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams)
    run_offsets = arrays.find_run_offsets(ngrams[order])
    return ngrams[order[run_offsets[:-1]]], arrays.row_sums(counts[order], run_offsets)


def _flush_counts(totals: dict[str, NgramCounts]) -> Iterator[pa.RecordBatch]:
    while totals:
        lang, (ngrams, counts) = totals.popitem()
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "n": counts}
        )
