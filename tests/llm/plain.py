"""Brute-force, pure-Python reference implementations of the corpus operators, and a synthetic text generator."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations, groupby

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def generate_text(seed, n_words):
    """Generate synthetic text that includes some stop words and non-ASCII characters."""
    rng = random.Random(seed)
    syllables = "an ble de é fo gu hi ja kö lu mi no pe qua ri so tu 字".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        word if rng.random() < 0.8 else rng.choice(["the", "of", "and"])
        for word in random_words
    )


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def detect_base_licenses(text):
    tokens = words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start, ngram in enumerate(sliding_windows(tokens, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def quality_counts(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(sliding_windows(tokens, 8))
    repeated = {
        start + offset
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def reference_contamination(texts, items, width=13):
    """Yield the word count, contaminated word positions and matched benchmark item ids for each text."""
    ngram_index = {}
    for item_id, text in items:
        for ngram in (
            sliding_windows(words(text), min(width, len(words(text))))
            if words(text)
            else []
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    for text in texts:
        tokens, hit_positions, matched_ids = words(text), set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        yield len(tokens), hit_positions, sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def reference_remove_repeats(docs, length=100):
    """Map each document id to its removed byte spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def shingles(text, width):
    tokens = split_on_whitespace(lower(text))
    return (
        frozenset(sliding_windows(tokens, min(width, len(tokens))))
        if tokens
        else frozenset()
    )


def near_duplicates(docs, width):
    """Return (doc id, shingle count, lowest id in the cluster, whether the document has that id) rows."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(
        (doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    ):
        if clusters[a] is not clusters[b] and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b])):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(doc_shingles),
            min(clusters[doc_id]),
            min(clusters[doc_id]) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def best_fit_bin_sizes(lengths, capacity):
    """Return the sorted bin sizes produced by best-fit packing."""
    bin_sizes = []
    for length in lengths:
        candidate_bins = [
            n for n, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        if candidate_bins:
            bin_sizes[max(candidate_bins, key=bin_sizes.__getitem__)] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def group_and_sort(rows, key, order):
    """Group rows by column ``key`` and sort each group by column ``order``."""
    sorted_rows = sorted(rows, key=lambda row: (row[key], row[order]))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, lambda row: row[key])
    }
