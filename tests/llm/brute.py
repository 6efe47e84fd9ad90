"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def in_fold(doc_id, fold, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def make_shingles(words, width):
    """Return all shingles of `width` words. Shorter non-empty input yields a single shingle."""
    width = min(width, len(words))
    return (
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        if words
        else []
    )


def compute_unigram_scores(docs):
    """Score (doc_id, text) rows with an add-one smoothed unigram model.

    Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score) tuples.
    """
    tokenized = [(doc_id, [*spaced_words(text), None]) for doc_id, text in docs]
    counts = Counter(
        t for doc_id, tokens in tokenized if not in_fold(doc_id, 2, 7) for t in tokens
    )
    total = sum(counts.values())
    return [
        (
            doc_id,
            in_fold(doc_id, 2, 7),
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]


def find_duplicate_groups(docs, width, percent):
    """Cluster documents by Jaccard similarity, comparing every pair that shares a shingle.

    Return (doc_id, n_shingles, component_id, kept) tuples.
    """
    shingle_sets = [set(make_shingles(spaced_words(text), width)) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for s in shingles for j in inverted_index[s]
        ).items():
            is_similar = 100 * overlap >= percent * (
                len(shingles) + len(shingle_sets[j]) - overlap
            )
            if is_similar and groups[i] is not groups[j]:
                groups[j] |= groups[i]
                for member in groups[i]:
                    groups[member] = groups[j]
        for shingle in shingles:
            inverted_index[shingle].append(i)
    component_ids = [
        min({docs[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            docs, shingle_sets, component_ids
        )
    ]


def compute_contamination(docs, items, width=10):
    """Return (doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each document."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        for ngram in make_shingles(plain_words(text), width):
            inverted_index[ngram].add(item_id)
    widths = {len(ngram) for ngram in inverted_index}
    rows = []
    for doc_id, text in docs:
        words = plain_words(text)
        hits = set()
        matched_ids = set()
        for size in widths:
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in inverted_index:
                    hits.update(range(i, i + size))
                    matched_ids |= inverted_index[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        rows.append(
            (doc_id, len(words), len(hits), len(matched_ids), digest, bool(hits))
        )
    return rows


def find_licence_statements(docs):
    """Return (doc_id, n_words, n_base, first_word, last_word, base_labels) for each document."""
    phrases = {
        "mit": ["under", "the", "mit", "license"],
        "apache-2": ["apache", "license", "version", "2"],
        "cc-by-nc": ["cc", "by", "nc"],
    }
    rows = []
    for doc_id, text in docs:
        words = plain_words(text)
        matches = [
            (i, label)
            for label, phrase in phrases.items()
            for i, word in enumerate(words)
            if word == phrase[0] and words[i : i + len(phrase)] == phrase
        ]
        offsets = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        bounds = min(offsets, default=None), max(offsets, default=None)
        rows.append((doc_id, len(words), len(matches), *bounds, labels))
    return rows


def compute_source_targets(sizes, weights, budget=1, max_epochs=3):
    """Compute exact target sizes, capping sources at `max_epochs` and redistributing the excess."""
    capped = {}
    while uncapped := {
        source: weights[source] for source in sizes if source not in capped
    }:
        remaining = Fraction(budget) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped
