"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Each sliding window of `window` words is fingerprinted by its minimum k-gram hash. The fingerprint
depends only on those words, so a document and a benchmark item that share a window also share a
fingerprint inside it. Fingerprints are stored with their context words. Document fingerprints are
joined to benchmark fingerprints, then each hit is expanded to its full windows, which are checked
against the benchmark's. Both joins use lookup tables with unique keys, so a phrase common to many
items and documents cannot cause a many-to-many join explosion.

A Bloom filter of the benchmark fingerprints prunes nearly all of the corpus before the join. Its
size is capped; an oversized benchmark only increases the false positive rate.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.llm import bloom
from carespine.llm.arrays import (
    list_array,
    matrix_rows,
    mix64,
    struct_array,
    window_hashes,
)
from carespine.llm.frames import pack_rows, unpack_rows
from carespine.llm.texts import (
    ALPHANUMERIC_RULE,
    Words,
    split_words,
    text_digest,
    make_text_udf,
)
from carespine.operators.joins import lookup_join, salted_join
from carespine.runtime.scratch import materialize, replace_materialized

WINDOW_WORDS = 10
GRAM_WORDS = 6

FILTER_BITS_PER_FINGERPRINT = 64
MAX_FILTER_BYTES = 32 << 20

_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: long, width: int, start: long, before: array<long>, after: array<long>>>"""
_WINDOW_KEYS = ["fingerprint", "extension"]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find the spans of `docs` (doc_id, text) that match a window of `benchmark` (item_id, text).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Text is
    split into words on ASCII punctuation, control characters and spaces, and A-Z is lowercased.

    Returns doc_id, n_words, spans (sorted, disjoint word ranges covered by matching windows, each
    with `start` and exclusive `end`) and item_ids (sorted and distinct). Null and empty texts have
    no words. Duplicate documents are preserved. Items with a null id are matched but omitted from
    item_ids. Other columns are ignored.
    """
    fingerprinted, hits = _search_overlaps(docs, benchmark, window)
    overlaps = lookup_join(
        fingerprinted.select("doc_id", "digest", "n_words"), hits, ["digest"], "left"
    )
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    ]
    return overlaps.select("doc_id", "n_words", *array_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which `find_benchmark_overlaps` finds a match, preserving all columns."""
    _, hits = _search_overlaps(docs, benchmark, window)
    packed = pack_rows(docs, doc_id=F.col("doc_id"), digest=text_digest("text"))
    return unpack_rows(
        lookup_join(packed, hits.select("digest"), ["digest"], "left_anti")
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of any sliding window, including ties."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    minima = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        np.minimum(minima, hashes[offset : offset + num_windows], out=minima)
    selected = np.zeros(len(hashes), bool)
    for offset in range(window_size):
        selected[offset : offset + num_windows] |= (
            hashes[offset : offset + num_windows] == minima
        )
    return np.flatnonzero(selected)


def _search_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents, and the spans and item ids per distinct matching text."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = _item_fingerprints(benchmark, window)
    counts_by_width = dict(items.groupBy("width").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sum(counts_by_width.values()))
    )
    widths = sorted(counts_by_width) or [window]

    def fingerprint_documents(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_RULE)
        batches = [
            _fingerprints(words, width, words.counts >= width, bloom_filter.value)
            for width in widths
        ]
        return struct_array(
            n_words=words.counts,
            prints=_group_fingerprints_by_text(batches, len(texts)),
        )

    fingerprint_udf = make_text_udf(
        fingerprint_documents, f"n_words long, prints {_FINGERPRINTS_SCHEMA}"
    )
    fingerprinted = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        fingerprint_udf("text").alias("scan"),
    )
    fingerprinted = materialize(
        fingerprinted.select("doc_id", "digest", "scan.*"), "fingerprints"
    )

    candidates = fingerprinted.filter(F.size("prints") > 0).dropDuplicates(["digest"])
    probes = materialize(candidates.select("digest", F.inline("prints")), "probes")
    return fingerprinted, materialize(_match_fingerprints(probes, items), "hits")


def _match_fingerprints(probes: DataFrame, items: DataFrame) -> DataFrame:
    """Return the spans and item ids of each text whose fingerprints expand to benchmark windows.

    The `roster` column is a hash of the set of items containing a window. Windows from the same
    items share it, so a long passage needs only one item lookup.
    """
    item_windows = materialize(
        _expand_to_windows(items).select(*_WINDOW_KEYS, "item_id").distinct(),
        "item-windows",
    )
    windows = item_windows.groupBy(*_WINDOW_KEYS).agg(
        F.bit_xor(F.xxhash64("item_id")).alias("roster")
    )
    windows = materialize(windows, "windows")
    item_sets = (
        lookup_join(item_windows, windows, _WINDOW_KEYS)
        .select("roster", "item_id")
        .distinct()
    )

    hits = lookup_join(
        probes, windows.select("fingerprint").distinct(), ["fingerprint"]
    )
    matched_windows = lookup_join(_expand_to_windows(hits), windows, _WINDOW_KEYS)
    matched_windows = replace_materialized(
        probes, matched_windows.select("digest", "start", "width", "roster"), "found"
    )

    spans = F.collect_set(F.array("start", F.col("start") + F.col("width") - 1))
    index_ranges = F.transform(spans, lambda span: F.sequence(span[0], span[1]))
    word_indices = F.sort_array(F.array_distinct(F.flatten(index_ranges))).alias(
        "words"
    )
    matched_items = salted_join(
        matched_windows.select("digest", "roster").distinct(), item_sets, ["roster"]
    )
    matched_items = matched_items.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    matches = (
        matched_windows.groupBy("digest")
        .agg(word_indices)
        .join(matched_items, "digest")
    )
    return matches.select(
        "digest", _as_spans(F.col("words")).alias("spans"), "item_ids"
    )


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_items(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_RULE)
        widths = np.clip(words.counts, 1, window)
        batches = [
            _fingerprints(words, int(width), widths == width)
            for width in np.unique(widths)
        ]
        return _group_fingerprints_by_text(batches, len(texts))

    fingerprint_udf = make_text_udf(fingerprint_items, _FINGERPRINTS_SCHEMA)
    return materialize(
        benchmark.select("item_id", F.inline(fingerprint_udf("text"))), "items"
    )


def _build_bloom_filter(items: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of the item fingerprints, collecting at most one row per cell."""
    num_cells = min(
        bloom.required_cells(count, FILTER_BITS_PER_FINGERPRINT), MAX_FILTER_BYTES // 8
    )

    def locate_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_indices, masks = bloom.locate_keys(
                batch["fingerprint"].to_numpy().view(np.uint64), num_cells
            )
            yield pa.record_batch({"cell": cell_indices, "bits": masks.view(np.int64)})

    cell_masks = items.select("fingerprint").mapInArrow(
        locate_fingerprints, "cell long, bits long"
    )
    merged_masks = (
        cell_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _fingerprints(
    words: Words,
    width: int,
    eligible: np.ndarray,
    bloom_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return (text indices, fingerprints) for the `width`-word windows of the eligible texts.

    Texts are concatenated for winnowing, which can add fingerprints near boundaries but loses none.
    """
    gram_size = min(GRAM_WORDS, width)
    context_offsets = np.arange(width - gram_size)
    hashes = mix64(window_hashes(words.hashes, gram_size))
    positions = winnow(hashes, len(context_offsets) + 1)
    if bloom_filter is not None:
        positions = positions[bloom.contains(bloom_filter, hashes[positions])]
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    is_valid = eligible[text_indices] & (
        positions + gram_size <= words.bounds[text_indices + 1]
    )
    positions, text_indices = positions[is_valid], text_indices[is_valid]
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]

    def gather_context(offsets: np.ndarray) -> pa.ListArray:
        indices = positions[:, None] + offsets
        in_bounds = (indices >= text_starts[:, None]) & (indices < text_ends[:, None])
        return matrix_rows(
            np.where(in_bounds, words.hashes.take(indices, mode="clip"), 0).view(
                np.int64
            )
        )

    return text_indices, struct_array(
        fingerprint=hashes[positions].view(np.int64),
        width=np.full(len(positions), width, np.int32),
        start=positions - text_starts,
        before=gather_context(-1 - context_offsets),
        after=gather_context(gram_size + context_offsets),
    )


def _group_fingerprints_by_text(
    batches: Sequence[tuple[np.ndarray, pa.StructArray]], num_texts: int
) -> pa.ListArray:
    text_indices = np.concatenate([indices for indices, _ in batches])
    order = np.argsort(text_indices, kind="stable")
    fingerprints = pa.concat_arrays([structs for _, structs in batches]).take(order)
    return list_array(
        fingerprints, np.searchsorted(text_indices[order], np.arange(num_texts + 1))
    )


def _expand_to_windows(prints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per full window, setting `start` to the window's start.

    `extension` is a hash of the fingerprint's context words. A zero word hash is boundary padding.
    """
    lead = F.col("lead")
    context_size = F.size("before")
    context = F.concat(
        F.slice("before", 1, lead), F.slice("after", 1, context_size - lead)
    )
    windows = prints.withColumn("lead", F.explode(F.sequence(F.lit(0), context_size)))
    return windows.filter(~F.array_contains(context, 0)).withColumns(
        {
            "extension": F.xxhash64("width", lead, context),
            "start": F.col("start") - lead,
        }
    )


def _as_spans(words: Column) -> Column:
    """Merge sorted, distinct word indices into contiguous `[start, end)` spans."""
    first_words = F.filter(
        words, lambda word, i: ~F.get(words, i - 1).eqNullSafe(word - 1)
    )
    last_words = F.filter(
        words, lambda word, i: ~F.get(words, i + 1).eqNullSafe(word + 1)
    )
    return F.zip_with(
        first_words,
        last_words,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
