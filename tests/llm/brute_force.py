"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, pairwise

import zstandard


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def ngrams(words: list, size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def backoff_scores(
    texts: list, corpus: list | None, order: int, backoff: float
) -> list[float]:
    def count_ngrams(text: str | None) -> Counter:
        words = split_words(text, lower=True)
        counts = Counter(
            gram for size in range(1, order + 1) for gram in ngrams(words, size)
        )
        counts[()] = len(words)
        return counts

    totals = Counter()
    for text in texts if corpus is None else corpus:
        totals.update(count_ngrams(text))

    def score_ngram(gram: tuple, held_out: Counter) -> float:
        count, context_count = (
            totals[part] - held_out[part] for part in (gram, gram[:-1])
        )
        if count:
            return count / context_count
        return backoff * (
            score_ngram(gram[1:], held_out)
            if len(gram) > 1
            else 1 / max(context_count, 1)
        )

    def score_text(text: str | None) -> float:
        words = split_words(text, lower=True)
        held_out = count_ngrams(text if corpus is None else None)
        grams = (
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        )
        return sum(math.log10(score_ngram(gram, held_out)) for gram in grams)

    return [score_text(text) for text in texts]


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return set(ngrams(words, min(len(words), 5))) if words else set()


def connected_components(texts: list, threshold_percent: int) -> list[int]:
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def water_fill_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def pack_by_sum_of_squares(
    sizes: list[int], capacity: int
) -> tuple[list[list], list[list]]:
    """Return the item indices in each full bin (in closing order) and in each open bin."""
    open_bins, full_bins = {}, []
    for index, size in enumerate(sizes):

        def cost_delta(level: int) -> int:
            n_source = len(open_bins.get(level, ()))
            n_target = len(open_bins.get(level + size, ()))
            source_delta = (n_source - 1) ** 2 - n_source**2 if level else 0
            return source_delta + (
                (n_target + 1) ** 2 - n_target**2 if level + size < capacity else 0
            )

        level = min(
            sorted((n for n in [0, *open_bins] if n + size <= capacity))[::-1],
            key=cost_delta,
        )
        contents = [*(open_bins[level].pop(0) if level else ()), index]
        if level and not open_bins[level]:
            del open_bins[level]
        (
            full_bins
            if level + size == capacity
            else open_bins.setdefault(level + size, [])
        ).append(contents)
    return full_bins, [contents for bins in open_bins.values() for contents in bins]


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = ngrams(words, 5)
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(5)
    }
    n_chars = sum(len(word.decode()) for word in words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(words), n_chars, n_symbols, len(lines) - len(set(lines)), len(repeated)


def quality_verdict(text: str | None, bands: tuple) -> str | None:
    """Return the rejection reason under the default rules and the given bands, or None."""

    def check_compression_ratio(data: bytes) -> str | None:
        size = min(max(len(data), bands[0][0]), bands[-1][0])
        lower_band, upper_band = next(
            pair for pair in pairwise(bands) if size <= pair[1][0]
        )
        fraction = math.log(size / lower_band[0]) / math.log(
            upper_band[0] / lower_band[0]
        )
        low, high = (
            a + fraction * (b - a) for a, b in zip(lower_band[1:], upper_band[1:])
        )
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        ratio = len(compressor.compress(data)) / len(data)
        return (
            "repetitive" if ratio < low else "incompressible" if ratio > high else None
        )

    n_words, *_, n_repeated = quality_counts(text)
    if n_words < 10 or 5 * n_repeated > n_words:
        return "few_words" if n_words < 10 else "repeated_words"
    data = text.encode()
    starts = {min(start, len(data) - 1024) for start in range(0, len(data), 1024)}
    is_outlier = [
        check_compression_ratio(data[start : start + 1024]) is not None
        for start in starts
        if start >= 0
    ]
    return check_compression_ratio(data) or (
        "odd_chunks" if sum(is_outlier) > 0.3 * len(is_outlier) else None
    )


def _is_luhn_valid(digits: str) -> bool:
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def find_rule_spans(text: str | None) -> list[tuple]:
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(float, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(digits(v)) <= 19 and _is_luhn_valid(digits(v)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def bootstrapped_scores(
    mentions: list[tuple], iterations: int, min_confidence: float
) -> dict[str, float]:
    """Score values by bootstrapping from seeds that share their contexts.

    Each mention is (left words, value, right words, status), where status is "seed", "valid" or
    "invalid".
    """
    values_by_context = defaultdict(set)
    for left, value, right, status in mentions:
        for context_type, context in enumerate(
            [left[1:], left, (left[1], right[0]), right]
        ):
            values_by_context[context_type, context].add((value, status != "invalid"))
    scores = seeds = {
        value: 1.0 for _, value, _, status in mentions if status == "seed"
    }
    for _ in range(iterations):
        new_scores = {}
        for candidates in values_by_context.values():
            valid = [value for value, is_valid in candidates if is_valid]
            support = sum(scores.get(value, 0) for value in valid)
            unconfirmed = (len(valid) - support) * 2 / (support + 2)
            confidence = support / (
                support + len(candidates) - len(valid) + unconfirmed + 2
            )
            if confidence >= min_confidence:
                new_scores |= {
                    value: max(new_scores.get(value, 0), 0.95 * confidence)
                    for value in valid
                }
        scores = new_scores | seeds
    return scores


def remove_repeated_substrings(texts: list, window: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text."""
    data = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in data
    ]
    counts = Counter(key for keys in window_hashes for key in keys)
    results = []
    for text, keys in zip(data, window_hashes):
        removal_mask = bytearray(len(text))
        for start in (i for i, key in enumerate(keys) if counts[key] > 1):
            removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def find_repeated_ngram_spans(texts: list, size: int) -> list[list[tuple]]:
    """Return each text's word spans covered by n-grams that occur more than once in ``texts``."""
    ngrams_by_text = [ngrams(split_words(text), size) for text in texts]
    counts = Counter(gram for grams in ngrams_by_text for gram in grams)
    results = []
    for grams in ngrams_by_text:
        covered = bytearray(len(grams) + size)
        for start in (i for i, gram in enumerate(grams) if counts[gram] > 1):
            covered[start : start + size] = b"\1" * size
        results.append([match.span() for match in re.finditer(b"\1+", covered)])
    return results


def rank_documents(
    docs: list[tuple], queries: dict, k: int, k1_tenths=20, b_percent=50
) -> list[tuple]:
    """Return the top-k (item ID, rank, doc ID, score) rows per query by exhaustive BM25 scoring."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    term_freqs = [(doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)

    def score_term(term: bytes, tf: Counter) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 100 - b_percent + b_percent * tf.total() * n_docs // total_length
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))

    rows = []
    for item_id, query_terms in zip(queries, map(count_terms, queries.values())):
        neg_scores = [
            (-sum(score_term(term, tf) for term in query_terms & tf), doc_id)
            for doc_id, tf in term_freqs
        ]
        top_k = enumerate(sorted(neg_scores)[:k], 1)
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_k
            if neg_score
        ]
    return rows


def build_trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build trie nodes from conversations of (role, text) turns by materializing every prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_tokens = Counter(), Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def to_row(prefix: tuple, conv_ids: list[int]) -> tuple:
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        ending_ids = ",".join(
            str(n) for n in conv_ids if len(conversations[n]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
        )
        return (
            conv_ids[0],
            len(prefix),
            parent,
            *counts,
            sha256(ending_ids.encode()).hexdigest(),
        )

    return [to_row(*node) for node in ids_by_prefix.items()]
