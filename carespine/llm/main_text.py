"""Extract the main text of web pages by diffing each page against pages with nearby URLs.

Pages on the same host with adjacent paths share a template. Each page is aligned with its
neighbours by longest common subsequence, and the shared lines are removed. Diffing cannot detect
boilerplate that varies between pages, such as reader comments and rotating adverts; that is removed
afterwards if the markup identifies it.

A run of adjacent duplicates or near-duplicates counts as one page regardless of its length, so a
page's neighbours are the nearest pages with a different article.

Pages are range-partitioned evenly by host and path, so a large host is spread over many tasks. A
first pass over line hashes finds the few pages that each partition needs from other partitions, so
the result does not depend on the boundaries. Each page is parsed twice and its text shuffled once.
Each task buffers its partition in memory and spills to a temporary file if it grows large.
"""

import bisect
import hashlib
import itertools
import os
import pickle
import tempfile
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.llm.alignment import lcs_indices
from carespine.llm.html_lines import (
    ARTICLE,
    FORM,
    FURNITURE,
    LINK,
    MAIN,
    extract_text_lines,
)
from carespine.llm.texts import iter_chunk_slices, make_text_udf
from carespine.runtime.scratch import materialize, release
from carespine.runtime.settings import SHUFFLE_PARTITIONS

# Among pages with a different article within MAX_NEIGHBOUR_RUNS runs, compare against the
# MAX_NEIGHBOURS with the longest common path prefix.
MAX_NEIGHBOUR_RUNS = 4
MAX_NEIGHBOURS = 4

# A line inside a marked article is removed only if all neighbours share it and there are at least
# this many of them.
MIN_SUPPORTING_PAGES = 3

# Text overlap ratios at or above which a neighbour may contain the same article.
MOST, NEARLY_ALL = 0.5, 0.8

# Minimum number of characters for a line to count as prose rather than a menu item.
PROSE_LENGTH = 30

# Difference levels between consecutive pages: identical, another version of the same prose, possibly
# a short article, or a different article. A difference starts a run at its level and all lower ones.
_COPY, _VERSION, _SHORT_ARTICLE, _OTHER_ARTICLE = range(4)
_LEVELS = _VERSION, _SHORT_ARTICLE, _OTHER_ARTICLE

_BYTES_IN_MEMORY = 64 << 20
_ROWS_PER_BATCH = 256
_SEPARATOR = "\x01"
_SIGNATURE_SCHEMA = pa.struct(
    {"key": pa.string(), "marked": pa.bool_(), "body": pa.list_(pa.int64())}
)
_PARSED_SCHEMA = pa.struct(
    {"lines": pa.string(), "roles": pa.binary(), "digest": pa.string()}
    | {"ranges": pa.list_(pa.int32())}
)
_EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    | dict.fromkeys(["n_lines", "n_shared_lines", "n_marked_lines"], pa.int64())
)


class Page(NamedTuple):
    """A parsed page. `key` is its sort key: host, path, id and content digest."""

    page_id: int | None
    url: str | None
    key: str
    own: bool
    lines: list[str]
    roles: bytes


class PageSignature(NamedTuple):
    """A fingerprint for duplicate detection.

    Each entry of `body` packs a line's length into the high bits and its hash into the low 32.
    """

    key: str
    marked: bool
    body: list[int] | None


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Extract the article text from each row of `pages` (page_id, url, html).

    Returns page_id, url, text (the remaining blocks in page order, joined by `separator`), n_lines,
    n_shared_lines (removed by diffing) and n_marked_lines (removed afterwards, based on markup).
    Null html yields empty text. A page with no host, or whose only neighbours are its duplicates,
    is filtered by markup alone. Duplicate rows are preserved, and other columns are ignored.
    """
    boundary_keys, diff_levels, extra_partitions = _plan_range_partitions(pages)

    def parse_pages(htmls: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for html, key in zip(htmls.to_pylist(), keys.to_pylist()):
            lines, roles, digest = _parse_page(html)
            key = _SEPARATOR.join([key, digest])
            partition_ids = [
                bisect.bisect_right(boundary_keys, key),
                *extra_partitions.get(key, []),
            ]
            rows.append(("\n".join(lines), roles, digest, partition_ids))
        return pa.array(rows, _PARSED_SCHEMA)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paired = _with_neighbours(_read_pages(batches, boundary_keys), diff_levels)
        results = (
            _extract_article(page, neighbours, separator) for page, neighbours in paired
        )
        while rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=_EXTRACTED_SCHEMA)

    fields = "lines string, roles binary, digest string, ranges array<int>"
    parse_udf = make_text_udf(parse_pages, fields)
    parsed = pages.select(
        "page_id", "url", parse_udf("html", _order_key()).alias("page")
    )
    partition_id = F.explode_outer("page.ranges").alias("range")
    assigned = parsed.select(
        "page_id", "url", "page.lines", "page.roles", "page.digest", partition_id
    )
    sort_key = F.concat_ws(_SEPARATOR, _order_key(), "digest")
    partitioned = (
        assigned.repartitionById(len(boundary_keys) + 1, "range")
        .withColumn("key", sort_key)
        .drop("digest")
    )
    count_fields = "n_lines long, n_shared_lines long, n_marked_lines long"
    return partitioned.sortWithinPartitions("key").mapInArrow(
        extract_partition, f"page_id long, url string, text string, {count_fields}"
    )


def _order_key() -> Column:
    url = F.coalesce("url", F.lit(""))
    pattern = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"
    host = F.lower(F.regexp_extract(url, pattern, 1))
    path = F.regexp_extract(url, pattern, 2)
    return F.concat_ws(_SEPARATOR, host, path, F.col("page_id").cast("string")).alias(
        "key"
    )


def _parse_page(html: str | None) -> tuple[list[str], bytes, str]:
    """Return a page's lines, their roles, and a digest of both."""
    parsed = extract_text_lines(html or "")
    lines = [line for line, _ in parsed]
    roles = bytes(role for _, role in parsed)
    digest = hashlib.blake2b("\n".join(lines).encode() + roles, digest_size=8)
    return lines, roles, digest.hexdigest()


def _build_signature(key: str, lines: Sequence[str], roles: bytes) -> PageSignature:
    body_indices, is_marked = _find_body_lines(roles)
    body = [len(lines[i]) << 32 | zlib.crc32(lines[i].encode()) for i in body_indices]
    return PageSignature(key, is_marked, body if lines else None)


def _difference_level(previous: PageSignature | None, current: PageSignature) -> int:
    """Classify how much a page differs from the previous one."""
    if previous is None or _host(previous.key) != _host(current.key):
        return _OTHER_ARTICLE
    previous_body = set(previous.body)
    current_body = set(current.body)
    if previous_body == current_body:
        return _COPY
    shared_lengths = [line >> 32 for line in previous_body & current_body]
    unique_chars = max(
        sum(line >> 32 for line in body) for body in (previous_body, current_body)
    ) - sum(shared_lengths)
    both_marked = previous.marked and current.marked
    if sum(shared_lengths) < (MOST if both_marked else NEARLY_ALL) * (
        sum(shared_lengths) + unique_chars
    ):
        return _OTHER_ARTICLE
    return (
        _SHORT_ARTICLE
        if not both_marked and _has_distinct_content(unique_chars, shared_lengths)
        else _VERSION
    )


def _has_distinct_content(unique_chars: int, shared_lengths: Iterable[int]) -> bool:
    """Return whether the unique text is too long to be a minor edit of the shared prose lines."""
    prose_chars = sum(length for length in shared_lengths if length >= PROSE_LENGTH)
    return prose_chars < NEARLY_ALL * (prose_chars + unique_chars)


def _host(key: str) -> str:
    return key.partition(_SEPARATOR)[0]


def _plan_range_partitions(
    pages: DataFrame,
) -> tuple[list[str], dict[str, int], dict[str, list[int]]]:
    """Plan the range partitions and the pages to replicate across their boundaries.

    Returns the first key after each boundary and, for keys near a boundary, their difference levels
    and the other partitions that need them.
    """
    summaries = _collect_range_boundaries(pages)
    diff_levels = {}
    previous = None
    for _, partition_levels, endpoints in summaries:
        diff_levels.update(partition_levels)
        if endpoints:
            first, last = (PageSignature(*endpoint) for endpoint in endpoints)
            diff_levels[first.key], previous = _difference_level(previous, first), last

    boundary_keys = [first_key for first_key, *_ in summaries[1:]]
    extra_partitions = defaultdict(set)
    for level in _LEVELS:
        run_starts = sorted(
            key for key, diff_level in diff_levels.items() if diff_level >= level
        )
        for partition_id, boundary_key in enumerate(boundary_keys):
            split = bisect.bisect_left(run_starts, boundary_key)
            for key in run_starts[max(split - MAX_NEIGHBOUR_RUNS - 1, 0) : split]:
                extra_partitions[key].add(partition_id + 1)
            for key in run_starts[split : split + MAX_NEIGHBOUR_RUNS]:
                extra_partitions[key].add(partition_id)
    return (
        boundary_keys,
        diff_levels,
        {key: sorted(ids) for key, ids in extra_partitions.items()},
    )


def _collect_range_boundaries(pages: DataFrame) -> list[tuple]:
    """Collect a boundary summary for each range partition.

    A summary holds the partition's first key, the difference levels that start its leading and
    trailing runs, and its first and last page signatures. Only a few dozen keys and two signatures
    per shuffle partition reach the driver.
    """

    def build_signatures(htmls: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for html, key in zip(htmls.to_pylist(), keys.to_pylist()):
            lines, roles, digest = _parse_page(html)
            rows.append(
                tuple(_build_signature(_SEPARATOR.join([key, digest]), lines, roles))
            )
        return pa.array(rows, _SIGNATURE_SCHEMA)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        leading = {level: [] for level in _LEVELS}
        trailing = {level: deque(maxlen=MAX_NEIGHBOUR_RUNS + 1) for level in _LEVELS}
        start_key = first = last = None
        for batch in batches:
            for page in map(PageSignature, *batch.to_pydict().values()):
                start_key = start_key or page.key
                if page.body is None:
                    continue
                diff_level = _difference_level(last, page)
                first = first or page
                last = page
                for level in _LEVELS[:diff_level]:
                    run_starts = (
                        leading
                        if len(leading[level]) <= MAX_NEIGHBOUR_RUNS
                        else trailing
                    )
                    run_starts[level].append((page.key, diff_level))
        if start_key:
            diff_levels = dict(itertools.chain(*leading.values(), *trailing.values()))
            diff_levels = pa.array(
                [list(diff_levels.items())], pa.map_(pa.string(), pa.int32())
            )
            endpoints = pa.array(
                [[tuple(first), tuple(last)] if first else []],
                pa.list_(_SIGNATURE_SCHEMA),
            )
            yield pa.record_batch(
                {"start": [start_key], "steps": diff_levels, "ends": endpoints}
            )

    fields = "key: string, marked: boolean, body: array<long>"
    signature = make_text_udf(build_signatures, f"struct<{fields}>")(
        "html", _order_key()
    )
    signatures = materialize(
        pages.select(signature.alias("page")).select("page.*"), "outlines"
    )
    partitioned = signatures.repartitionByRange(
        SHUFFLE_PARTITIONS.get(pages.sparkSession), "key"
    )
    summary_schema = (
        f"start string, steps map<string, int>, ends array<struct<{fields}>>"
    )
    summaries = (
        partitioned.sortWithinPartitions("key")
        .mapInArrow(summarize_partition, summary_schema)
        .collect()
    )
    release(signatures)
    return sorted(summaries, key=lambda row: row.start)


def _read_pages(
    batches: Iterable[pa.RecordBatch], boundary_keys: Sequence[str]
) -> Iterator[Page]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["lines"]):
            for page_id, url, lines, roles, partition_id, key in zip(
                *batch[chunk].to_pydict().values()
            ):
                is_owned = bisect.bisect_right(boundary_keys, key) == partition_id
                yield Page(
                    page_id,
                    url,
                    key,
                    is_owned,
                    lines.split("\n") if lines else [],
                    roles,
                )


def _with_neighbours(
    pages: Iterable[Page], diff_levels: Mapping[str, int]
) -> Iterator[tuple[Page, list[Page]]]:
    """Yield each page this partition owns with its same-host candidate neighbours, nearest first.

    `diff_levels` covers the pages whose predecessor may not have been sent to this partition.
    """
    with tempfile.SpooledTemporaryFile(_BYTES_IN_MEMORY) as buffer:

        @lru_cache(2 * (MAX_NEIGHBOUR_RUNS + 1) * len(_LEVELS))
        def load_page(offset: int) -> Page:
            buffer.seek(offset)
            return Page(*pickle.load(buffer))

        owned_offsets, run_starts, previous = [], {level: [] for level in _LEVELS}, None
        for page in pages:
            offset = buffer.tell()
            pickle.dump(tuple(page), buffer)
            if page.own:
                owned_offsets.append(offset)
            if page.lines and not (previous and previous.key == page.key):
                signature = _build_signature(page.key, page.lines, page.roles)
                for level in _LEVELS[
                    : diff_levels.get(page.key, _difference_level(previous, signature))
                ]:
                    run_starts[level].append(offset)
                previous = signature

        for offset in owned_offsets:
            page = load_page(offset)
            host = _host(page.key)
            candidates = (
                _nearest_runs(offset, run_starts) if host and page.lines else []
            )
            ranked = sorted(
                (
                    -len(os.path.commonprefix([page.key, load_page(run_start).key])),
                    distance,
                    run_start,
                )
                for distance, run_start in candidates
            )
            yield page, [
                load_page(run_start)
                for neg_prefix_len, _, run_start in ranked
                if -neg_prefix_len > len(host)
            ]


def _nearest_runs(
    offset: int, run_starts: Mapping[int, Sequence[int]]
) -> list[tuple[int, int]]:
    """Return (distance, offset) for the first page of each neighbouring run, at every level.

    Versions are distinguished only within the page's own article; any other article counts once.
    """
    neighbour_offsets = set()
    article_starts = run_starts[_SHORT_ARTICLE]
    article_index = bisect.bisect_right(article_starts, offset)
    for level, starts in run_starts.items():
        run_index = bisect.bisect_right(starts, offset) - 1
        for start in (
            *starts[max(run_index - MAX_NEIGHBOUR_RUNS, 0) : run_index],
            *starts[run_index + 1 : run_index + 1 + MAX_NEIGHBOUR_RUNS],
        ):
            if (
                level != _VERSION
                or bisect.bisect_right(article_starts, start) == article_index
            ):
                neighbour_offsets.add(start)
    sorted_offsets = sorted(neighbour_offsets)
    split = bisect.bisect_left(sorted_offsets, offset)
    return [
        *enumerate(reversed(sorted_offsets[:split])),
        *enumerate(sorted_offsets[split:]),
    ]


def _extract_article(page: Page, neighbours: Sequence[Page], separator: str) -> tuple:
    body, is_marked = _find_body_lines(page.roles)
    template = _template_lines(page, neighbours, body, is_marked)
    article_lines = [page.lines[i] for i in sorted(body - template)]
    n_removed = len(page.lines) - len(article_lines)
    counts = len(page.lines), len(template), n_removed - len(template)
    return page.page_id, page.url, separator.join(article_lines), *counts


def _template_lines(
    page: Page, neighbours: Sequence[Page], body: set[int], is_marked: bool
) -> set[int]:
    """Return the indices of template lines, chosen by a vote among the page's neighbours.

    The more a line looks like article text, the more neighbours must share it. A neighbour with the
    same article gives no evidence about the template, so it does not vote. It is detected by
    sharing most of a marked article. If no article is marked, near-total overlap may also indicate
    a short article. That is assumed if enough neighbours differ in the text that remains after
    removing the template found from clearly different pages. If those reveal no template, shared
    prose counts as article text and shared short lines do not.
    """

    def count_chars(indices: Iterable[int]) -> int:
        return sum(len(page.lines[i]) for i in indices)

    @cache
    def align(neighbour_index: int) -> set[int]:
        return set(lcs_indices(page.lines, neighbours[neighbour_index].lines))

    def select_alignments(is_eligible: Callable[[set[int]], bool]) -> list[set[int]]:
        return list(
            itertools.islice(
                filter(is_eligible, map(align, range(len(neighbours)))), MAX_NEIGHBOURS
            )
        )

    def find_consensus_lines(alignments: list[set[int]]) -> set[int]:
        quorum = (
            max(len(alignments), MIN_SUPPORTING_PAGES)
            if is_marked
            else len(alignments) // 2 + 1
        )
        votes = Counter(itertools.chain.from_iterable(alignments))
        return {i for i, count in votes.items() if i not in body or count >= quorum}

    def has_different_article(shared: set[int]) -> bool:
        if template:
            return count_chars(article & shared) < NEARLY_ALL * count_chars(article)
        return _has_distinct_content(
            count_chars(body - shared), (len(page.lines[i]) for i in body & shared)
        )

    overlap_limit = max((MOST if is_marked else NEARLY_ALL) * count_chars(body), 1)
    template = find_consensus_lines(
        select_alignments(lambda shared: count_chars(body & shared) < overlap_limit)
    )
    if is_marked:
        return template
    article = body - template
    alignments = select_alignments(has_different_article)
    return (
        find_consensus_lines(alignments)
        if len(alignments) >= MIN_SUPPORTING_PAGES
        else template
    )


def _find_body_lines(roles: bytes) -> tuple[set[int], bool]:
    """Return the indices of candidate body lines, and whether markup marks them as the article."""
    for required, excluded in (
        (ARTICLE, FURNITURE | FORM),
        (MAIN, FURNITURE | FORM | LINK),
        (0, FURNITURE | FORM | LINK),
        # Some frameworks wrap the whole page in a form.
        (ARTICLE, FURNITURE),
    ):
        indices = {
            i
            for i, role in enumerate(roles)
            if role & (required | excluded) == required
        }
        if any(not roles[i] & LINK for i in indices):
            return indices, required == ARTICLE
    return set(), False
