"""Quality rules based on word, symbol and repetition counts and zstandard compression ratio bands.

The compression ratio of prose depends mostly on its length. Text below the band for its length is
repetitive, and text above it is noise or encoded data. Fixed-size chunks are also checked, because
a document that mixes both kinds can have a normal overall ratio.

Applying the rules takes a single pass over the texts with no shuffle. The default bands must accept
many kinds of prose, so `fit_bands` first narrows them to the distribution of the input corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY, WHITESPACE, select_text_bytes
from dockflow.llm.kernels import arrays
from dockflow.llm.kernels.words import hash_windows, find_window_starts, hash_words

SYMBOLS = b"#*$%&|<>"

# (length in bytes, min ratio, max ratio) of compressed to original size, for prose in an
# alphabetic script. Short texts can exceed a ratio of 1 because of the zstandard frame header.
PROSE_BANDS = (
    (16, 0.60, 2.00),
    (64, 0.55, 1.30),
    (128, 0.52, 1.10),
    (256, 0.46, 0.88),
    (512, 0.44, 0.77),
    (1024, 0.39, 0.65),
    (2048, 0.36, 0.58),
    (4096, 0.33, 0.52),
    (16384, 0.28, 0.49),
    (65536, 0.24, 0.47),
)

_CLASSES_PER_DOUBLING = 2
# The distance (in length classes) and the text count at which a class's weight is halved.
_HALF_WEIGHT_CLASSES = 1.5
_HALF_WEIGHT_TEXTS = 100
# Weight of the input bands as a prior for the fitted ones, as an equivalent number of texts.
_PRIOR_TEXTS = 10
# Minimum standard deviation as a fraction of the input band's width, even for a uniform corpus.
_MIN_DEVIATION = 0.03
_IQR_PER_STDDEV = 1.349

_COMPRESSION_LEVEL = 3
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """doc_id long, text_hash int, n_words long, word_chars long, n_symbols long,
    n_dup_lines long, n_repeat_words long, n_bytes long, ratio double, min_ratio double,
    max_ratio double, n_chunks long, n_odd_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept. All limits are inclusive.

    Attributes:
        min_words: Minimum word count.
        repeat_window: Size, in words, of the sliding window used to detect repetition.
        max_repeat_percent: Maximum percentage of words that may fall in repeated windows.
        bands: ``(bytes, min ratio, max ratio)`` in ascending order of length. Bands are
            interpolated over log length and clamped to the first and last band outside that range.
        chunk_bytes: Chunk size. The last chunk is aligned to the end of the text, so it may overlap
            the previous one.
        max_odd_chunks: Maximum fraction of chunks that may fall outside the band for their length.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunks: float = 0.3

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios for the given text lengths."""
        knots, min_ratios, max_ratios = zip(*self.bands)
        log_lengths = np.log(np.maximum(lengths, 1))
        knots = np.log(knots)
        return np.interp(log_lengths, knots, min_ratios), np.interp(
            log_lengths, knots, max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each text and flag it as ``kept`` or give a rejection ``reason``.

    An empty text has a ``ratio`` of 1 and fails the word count rule. Duplicate rows are evaluated
    independently. Memory use per task is about 15 times the size of the longest text.

    Returns:
        For each row: its key; ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``;
        ``n_bytes``, ``ratio`` with its band, ``n_chunks`` and ``n_odd_chunks``; ``base_failed``
        (count-based rules only), ``reason`` and ``kept``.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            counts = _compute_text_counts(batch["text"], rules.repeat_window)
            ratios = _compute_compression_ratios(batch["text"].to_pylist(), rules)
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | counts | ratios
            )

    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(too_short, "few_words")
        .when(too_repetitive, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            F.col("n_odd_chunks") > rules.max_odd_chunks * F.col("n_chunks"),
            "odd_chunks",
        )
    )
    flags = {
        "base_failed": too_short | too_repetitive,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return (
        select_text_bytes(docs)
        .mapInArrow(compute_metrics, _METRICS_SCHEMA)
        .withColumns(flags)
    )


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    stddevs_below: float = 3.5,
    stddevs_above: float = 7.0,
) -> QualityRules:
    """Return the rules with their bands narrowed to fit all distinct texts that pass them.

    The fitted bands form a smooth curve over log length. Its centre and width are weighted means of
    the medians and interquartile ranges of all length classes, which are robust to a minority of
    low-quality texts. Closer and larger classes get more weight, so a rare length is treated like
    the nearest common ones. The smaller the corpus, the closer the curve stays to the input bands.
    Only a histogram is collected to the driver.

    Args:
        stddevs_below, stddevs_above: Number of standard deviations from the median still accepted
            as prose. The upper tolerance is larger because a few names or numbers make valid text
            harder to compress.
    """
    length_class = F.round(_CLASSES_PER_DOUBLING * F.log2("n_bytes")).cast("int")
    # Normalise each ratio to its position in its band (0 to 1) to make it comparable across lengths.
    position = F.try_divide(
        F.col("ratio") - F.col("min_ratio"), F.expr("max_ratio - min_ratio")
    )
    valid_docs = apply_quality_rules(docs, rules).where("kept AND n_bytes > 0")
    histogram = valid_docs.groupBy(length_class, F.round(position, 3)).agg(
        F.count_distinct("text_hash")
    )
    classes, counts, medians, stddevs = _compute_class_statistics(
        histogram.dropna().collect()
    )
    if not stddevs.any():
        return rules

    # One cluster of near-duplicates can dominate a class, so down-weight classes with little spread.
    class_weights = counts / (counts + _HALF_WEIGHT_TEXTS)
    class_weights *= stddevs / (stddevs + np.average(stddevs, weights=class_weights))
    class_range = _CLASSES_PER_DOUBLING * np.log2(
        [rules.bands[0][0], rules.bands[-1][0]]
    )
    grid = np.arange(min(class_range[0], *classes), max(class_range[1], *classes) + 1)
    weights = class_weights / (
        1 + ((grid[:, None] - classes) / _HALF_WEIGHT_CLASSES) ** 4
    )
    centre, stddev = (
        weights @ values / weights.sum(axis=1) for values in (medians, stddevs)
    )
    stddev = np.maximum(stddev, _MIN_DEVIATION)

    fit_weight = counts.sum() / (counts.sum() + _PRIOR_TEXTS)
    margins = fit_weight * np.clip(
        [centre - stddevs_below * stddev, 1 - centre - stddevs_above * stddev], 0, 1
    )
    lengths = np.round(2 ** (grid / _CLASSES_PER_DOUBLING)).astype(int)
    min_ratios, max_ratios = rules.band(lengths)
    min_shift, max_shift = margins * (max_ratios - min_ratios)
    bands = zip(
        lengths.tolist(),
        (min_ratios + min_shift).tolist(),
        (max_ratios - max_shift).tolist(),
    )
    return replace(rules, bands=tuple(bands))


def _compute_class_statistics(histogram: list[tuple]) -> np.ndarray:
    """Return the length classes, their text counts, and each one's band position statistics.

    The statistics are the median and a robust standard deviation estimated from the IQR.
    """
    classes, positions, counts = np.array(histogram, float).reshape(-1, 3).T
    rows = []
    for length_class in np.unique(classes):
        in_class = classes == length_class
        q1, median, q3 = np.quantile(
            positions[in_class],
            (0.25, 0.5, 0.75),
            weights=counts[in_class],
            method="inverted_cdf",
        )
        stddev = (q3 - q1) / _IQR_PER_STDDEV
        rows.append((length_class, counts[in_class].sum(), median, stddev))
    return np.reshape(rows, (-1, 4)).T


def _compute_text_counts(column: pa.Array, window_size: int) -> dict:
    word_hashes, offsets = hash_words(column)
    starts = find_window_starts(offsets, window_size)
    window_hashes = hash_windows(word_hashes, window_size)[starts].view(np.int64)
    repeat_starts = starts[
        arrays.count_occurrences(
            window_hashes + arrays.offsets_to_row_indices(offsets)[starts]
        )
        > 1
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for i in range(window_size):
        is_repeated[repeat_starts + i] = True

    texts = column.to_pylist()
    ignored_bytes = WHITESPACE.encode() + _UTF8_CONTINUATIONS
    non_blank_lines = ([*filter(bytes.strip, text.split(b"\n"))] for text in texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": arrays.row_sums(is_repeated, offsets),
    }


def _compute_compression_ratios(texts: list[bytes], rules: QualityRules) -> dict:
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    )
    chunk_size = rules.chunk_bytes

    def compute_ratio(text: bytes) -> float:
        return len(compressor.compress(text)) / len(text) if text else 1.0

    def compute_chunk_ratios(text: bytes) -> list[float]:
        ends = (
            [*range(chunk_size, len(text), chunk_size), len(text)]
            if len(text) >= chunk_size
            else []
        )
        return [compute_ratio(text[end - chunk_size : end]) for end in ends]

    lengths = np.array([len(text) for text in texts])
    min_ratios, max_ratios = rules.band(lengths)
    chunk_min, chunk_max = map(float, rules.band(chunk_size))
    chunk_ratios = [compute_chunk_ratios(text) for text in texts]
    return {
        "n_bytes": lengths,
        "ratio": [compute_ratio(text) for text in texts],
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "n_chunks": [len(ratios) for ratios in chunk_ratios],
        "n_odd_chunks": [
            sum(not chunk_min <= ratio <= chunk_max for ratio in ratios)
            for ratios in chunk_ratios
        ],
    }
