"""Licence scanning with a positional inverted index of the templates' rarest words.

Each template is indexed by its anchors: the words with the highest inverse document frequency
(IDF). Every anchor found in a text votes for the template start position it implies. Positions
with enough votes become candidates, which are verified against the template's key phrases.
Matching is a single scan with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carespine.llm.arrays import (
    lengths_to_bounds,
    lookup_sorted,
    concat_ranges,
    struct_array,
)
from carespine.llm.licence_templates import TEMPLATES, Template
from carespine.llm.texts import ALPHANUMERIC_RULE, Words, split_words, make_text_udf

ANCHORS_PER_TEMPLATE = 8

# Fuzzy matching thresholds: the fraction of a template's anchor weight required for a candidate,
# and how far words may shift from their expected positions, as a fraction of template length.
MIN_ANCHOR_SHARE = 0.5
DRIFT_SHARE = 0.25

# The index is serialized with every task, so cap the total word count across all templates.
MAX_TEMPLATE_WORDS = 1_000_000

_PREFILTER_BITS = 18
_MATCH_SCHEMA = pa.struct(
    {
        "start": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licences(
    docs_df: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Find all licence notices in the full text of each row of `docs_df` (doc_id, text).

    Text is split on ASCII punctuation, control characters and spaces, and A-Z is lowercased.
    Returns doc_id, n_words and matches (sorted by position). Each match has start (the zero-based
    word offset of its first key phrase), template (the template index), label and score (the
    IDF-weighted fraction of the notice's words found near their expected positions). Null and empty
    texts have no words and no matches. Duplicate rows are preserved; other columns are ignored.
    """
    match_schema = "struct<start: long, template: int, label: string, score: double>"
    scan_udf = make_text_udf(
        TemplateIndex(templates).scan, f"n_words long, matches array<{match_schema}>"
    )
    return docs_df.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )


class TemplateIndex:
    """Templates encoded as one-based word IDs, with a posting list for each anchor word."""

    def __init__(self, templates: Sequence[Template]):
        words = _tokenize([template.text for template in templates])
        if not 0 < len(words.hashes) <= MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"each template needs a word, and all at most {MAX_TEMPLATE_WORDS}"
            )
        self.vocabulary = np.unique(words.hashes)
        self.labels = [template.label for template in templates]
        self.notices = np.split(self._number(words.hashes), words.bounds[1:-1])
        self.phrases = [self._key_phrases(template) for template in templates]

        doc_freqs = np.bincount(
            np.concatenate([np.unique(notice) for notice in self.notices])
        )
        self.idf = np.log1p(len(templates) / np.maximum(doc_freqs, 1))
        postings = sorted(
            (notice[position], template_idx, position)
            for template_idx, notice in enumerate(self.notices)
            for position in self._anchors(notice)
        )
        self.anchor, self.template, self.position = np.array(postings).T
        self.posting_bounds = lengths_to_bounds(
            np.bincount(self.anchor, minlength=len(doc_freqs))
        )
        self.screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self.screen[self.vocabulary[self.anchor - 1] >> (64 - _PREFILTER_BITS)] = True

        is_fuzzy = np.array([bool(template.key_phrases) for template in templates])
        self.drift = np.where(is_fuzzy, np.ceil(DRIFT_SHARE * words.counts), 0).astype(
            np.int64
        )
        weights = np.bincount(self.template, self.idf[self.anchor])
        self.quorum = weights * np.where(is_fuzzy, MIN_ANCHOR_SHARE, 0.999)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return n_words and matches for each text."""
        words = split_words(texts, ALPHANUMERIC_RULE)
        best_scores = [{} for _ in range(len(texts))]
        for text_idx, template_idx, start in self._proposals(words):
            if match := self._verify(words.of(text_idx), template_idx, start):
                key = (match[0], template_idx)
                best_scores[text_idx][key] = max(
                    match[1], best_scores[text_idx].get(key, 0)
                )
        matches = [
            [
                (*key, self.labels[key[1]], score)
                for key, score in sorted(text_scores.items())
            ]
            for text_scores in best_scores
        ]
        return struct_array(
            n_words=words.counts, matches=pa.array(matches, pa.list_(_MATCH_SCHEMA))
        )

    def _proposals(self, words: Words) -> list[list[int]]:
        """Return the (text index, template index, start) candidates with enough anchor votes."""
        positions = np.flatnonzero(
            self.screen[(words.hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        anchors = self._number(words.hashes[positions])
        counts = np.diff(self.posting_bounds)[anchors]
        posting_idx = concat_ranges(self.posting_bounds[anchors], counts)
        positions = np.repeat(positions, counts)
        template_idx = self.template[posting_idx]
        starts = positions - self.position[posting_idx]

        votes = (template_idx << 40) + starts
        sort_idx = np.argsort(votes)
        votes = votes[sort_idx]
        drift = self.drift[template_idx[sort_idx]]
        cum_weights = np.concatenate(
            [[0], np.cumsum(self.idf[self.anchor[posting_idx[sort_idx]]])]
        )
        low = votes.searchsorted(votes - drift)
        high = votes.searchsorted(votes + drift, "right")
        selected = sort_idx[
            cum_weights[high] - cum_weights[low] >= self.quorum[template_idx[sort_idx]]
        ]
        text_idx = np.searchsorted(words.bounds, positions[selected], side="right") - 1
        candidates = np.column_stack(
            [
                text_idx,
                template_idx[selected],
                starts[selected] - words.bounds[text_idx],
            ]
        )
        return np.unique(candidates, axis=0).tolist()

    def _verify(
        self, hashes: np.ndarray, template_idx: int, start: int
    ) -> tuple[int, float] | None:
        """Return (first key phrase position, score), or None if any key phrase fails to match."""
        notice = self.notices[template_idx]
        drift = int(self.drift[template_idx])
        window_start = max(start - drift, 0)
        window = _encode_word_ids(
            self._number(hashes[window_start : start + len(notice) + drift])
        )

        def find_phrase(phrase: str, offset: int) -> int:
            expected = start + offset - window_start
            low = expected - drift
            high = expected + len(phrase) + drift
            return window.find(phrase, max(low, 0), max(high, 0))

        positions = [
            find_phrase(phrase, offset) for phrase, offset in self.phrases[template_idx]
        ]
        if min(positions) < 0:
            return None
        is_matched = [
            find_phrase(word, offset) >= 0
            for offset, word in enumerate(_encode_word_ids(notice))
        ]
        return window_start + positions[0], float(
            self.idf[notice[is_matched]].sum() / self.idf[notice].sum()
        )

    def _number(self, hashes: np.ndarray) -> np.ndarray:
        return lookup_sorted(
            self.vocabulary, np.arange(1, len(self.vocabulary) + 1), hashes, 0
        )

    def _anchors(self, notice: np.ndarray) -> np.ndarray:
        """Return the positions of the top half of words by IDF, up to `ANCHORS_PER_TEMPLATE`."""
        num_anchors = min((len(notice) + 1) // 2, ANCHORS_PER_TEMPLATE)
        return np.argsort(-self.idf[notice], kind="stable")[:num_anchors]

    def _key_phrases(self, template: Template) -> list[tuple[str, int]]:
        words = _tokenize([template.text, *(template.key_phrases or [template.text])])
        notice, *phrases = map(
            _encode_word_ids, np.split(self._number(words.hashes), words.bounds[1:-1])
        )
        if not all(phrase and phrase in notice for phrase in phrases):
            raise ValueError(
                f"a key phrase of {template.label} is not part of its text"
            )
        return [(phrase, notice.index(phrase)) for phrase in phrases]


def _tokenize(texts: Sequence[str]) -> Words:
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC_RULE)


def _encode_word_ids(numbers: np.ndarray) -> str:
    """Encode each word ID as one character so that phrases can be found by substring search."""
    return "".join(map(chr, numbers.tolist()))
