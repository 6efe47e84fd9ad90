"""Document scoring with a word n-gram model stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted. Smoothing uses an absolute discount of one, so
singleton n-grams contribute only to their context totals and can be omitted from the filter.

A filter that fits in `max_broadcast_bytes` is broadcast, and scoring is a single scan. A larger
filter stays sharded and lookups are shuffled to the shards, giving identical scores. Each chunk of
texts looks up each distinct key once, using eight bytes per request and two per response.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.llm.arrays import (
    lengths_to_bounds,
    factorize,
    list_array,
    lookup_sorted,
    owners,
    run_bounds,
    struct_array,
    segment_sums,
)
from carespine.llm.count_filter import decode_counts, encode_counts
from carespine.llm.ngrams import (
    Probe,
    Tokens,
    ngram_key,
    probe_statistics,
    build_statistics_shard,
)
from carespine.llm.texts import iter_chunk_slices, make_text_udf
from carespine.operators.joins import salted_join
from carespine.runtime.scratch import materialize, short_lived_shuffles
from carespine.runtime.settings import SHUFFLE_PARTITIONS

MAX_BROADCAST_BYTES = 128 << 20
MAX_BROADCAST_WORDS = 1_000_000

KEYS_PER_SHARD = 250_000
BUCKETS_PER_PARTITION = 4

# Larger chunks deduplicate more n-grams, reducing shuffle when counting and lookups when scoring.
_COUNTING_BYTES = 6 << 20
_SCORING_BYTES = 2 << 20

# Sharded scoring runs in multiple passes so only one pass's shuffle files are on disk at a time.
_TURNS = 4

_SCORES_SCHEMA = "n_tokens long, base_score double, rare array<long>, score double"

# Computes per-text scores from a batch of tokens and a filter lookup function.
Scorer = Callable[[Tokens, Probe], pa.StructArray]


@dataclass(frozen=True)
class LanguageModel:
    """A materialized Bloom filter (shard, size, cells) and exact token counts (key, count)."""

    order: int
    shards: DataFrame
    shard_count: int
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int

    @property
    def denominator(self) -> int:
        """The denominator for add-one unigram smoothing, including one unknown token."""
        return self.tokens + self.distinct_tokens + 1


def train_language_model(docs_df: DataFrame, order: int = 2) -> LanguageModel:
    """Train on all n-grams up to `order` in the full `text` of every row, including duplicates.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null
    and empty texts have only that token. A model trained on no rows gives every text probability 1.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    is_word = F.col("is_word")
    with short_lived_shuffles(docs_df.sparkSession):
        counts_df = materialize(_count_ngrams(docs_df, order), "ngrams")
        num_keys, num_tokens, vocab_size = counts_df.agg(
            F.count("*"), F.sum(F.when(is_word, F.col("count"))), F.count_if(is_word)
        ).first()
        shard_count = num_keys // KEYS_PER_SHARD + 1
        shards_df = materialize(_build_shards(counts_df, shard_count), "filter")
    vocab_df = counts_df.filter(is_word).select("key", "count")
    return LanguageModel(
        order, shards_df, shard_count, vocab_df, num_tokens or 0, vocab_size
    )


def score_documents(
    docs_df: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score the full text of each row of `docs_df` (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score (log10 probability under
    an exact add-one unigram baseline) and score (log10 probability under the model). Null texts are
    treated as empty. Duplicate rows are preserved; other columns are ignored.

    The baseline broadcasts the counts of the most frequent words and joins only on the remaining
    words, which avoids skewed join keys.
    """
    texts_df = docs_df.select("doc_id", "text")
    frequent_words, min_count = _collect_frequent_words(
        model.vocabulary, max_broadcast_words
    )
    frequent_words = docs_df.sparkSession.sparkContext.broadcast(frequent_words)
    order = model.order
    denominator = model.denominator

    def score_tokens(tokens: Tokens, probe: Probe) -> pa.StructArray:
        hashes, bounds = tokens.predicted()
        unique_hashes, codes = factorize(hashes)
        counts = lookup_sorted(*frequent_words.value, unique_hashes.view(np.int64), 0)
        is_rare = (counts == 0)[codes]
        return struct_array(
            n_tokens=np.diff(bounds),
            base_score=segment_sums(
                np.log10((counts + 1) / denominator)[codes], bounds
            ),
            rare=list_array(
                hashes[is_rare].view(np.int64),
                lengths_to_bounds(segment_sums(is_rare, bounds)),
            ),
            score=tokens.log10_probability(order, denominator, probe),
        )

    if 8 * (model.shards.agg(F.sum("size")).first()[0] or 0) <= max_broadcast_bytes:
        scored_df = _score_by_broadcast(texts_df, model, score_tokens)
    else:
        scored_df = _score_by_shards(texts_df, model, score_tokens)
    return _adjust_for_rare_words(
        scored_df, model.vocabulary.filter(F.col("count") < min_count)
    )


def _count_ngrams(docs_df: DataFrame, order: int) -> DataFrame:
    """Count words and n-grams, returning (key, is_word, count, repeats).

    Each row holds a word count, a non-singleton n-gram count, or a partial sum of the `repeats`
    that follow a context. Counts are pre-aggregated per chunk and shuffled as packed arrays.
    """
    num_buckets = BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.get(docs_df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _COUNTING_BYTES):
                tokens = Tokens(batch["text"][chunk])
                words = tokens.predicted().hashes
                yield _count_into_buckets(
                    words, np.zeros(len(words), np.uint32), True, num_buckets
                )
                for length, contexts in enumerate(tokens.keys(order)[:-1], start=1):
                    ends = np.flatnonzero(tokens.depth >= length)
                    yield _count_into_buckets(
                        contexts[ends - 1], tokens.tags()[ends], False, num_buckets
                    )

    schema = "bucket long, stems binary, tags binary, counts binary, is_word boolean"
    grouped = (
        docs_df.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("bucket", "is_word")
    )
    return grouped.applyInArrow(
        _sum_bucket, "key long, is_word boolean, count long, repeats long"
    )


def _count_into_buckets(
    stems: np.ndarray, tags: np.ndarray, is_word: bool, num_buckets: int
) -> pa.RecordBatch:
    """Count n-grams (context, tag) or words (hash, 0) and hash-partition them into buckets."""
    keys = ngram_key(stems, tags)
    sort_idx = np.argsort(keys)
    bounds = run_bounds(keys[sort_idx])
    unique_idx = sort_idx[bounds[:-1]]
    bucket = ((keys[unique_idx] >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    counts = np.diff(bounds).astype(np.uint32)
    batch = _pack_bucket_rows(
        bucket, stems=stems[unique_idx], tags=tags[unique_idx], counts=counts
    )
    return batch.append_column("is_word", pa.repeat(is_word, len(batch)))


def _pack_bucket_rows(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each run of equal bucket IDs into one row, serializing each column as raw bytes."""
    bounds = run_bounds(bucket)
    packed = {
        name: pa.array(
            [values[start:end].tobytes() for start, end in pairwise(bounds)],
            pa.binary(),
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[bounds[:-1]], **packed})


def _unpack_columns(rows: pa.Table, **dtypes: type) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    ]


def _sum_bucket(bucket: pa.Table) -> pa.Table:
    stems, tags, counts = _unpack_columns(
        bucket, stems=np.uint64, tags=np.uint32, counts=np.uint32
    )

    def make_table(
        keys: np.ndarray, is_word: bool, count: np.ndarray, repeats: np.ndarray
    ) -> pa.Table:
        columns = [keys.view(np.int64), np.full(len(keys), is_word), count, repeats]
        return pa.table(columns, names=["key", "is_word", "count", "repeats"])

    keys = ngram_key(stems, tags)
    unique_idx, counts = _sum_by_key(keys, counts)
    if bucket["is_word"][0].as_py():
        return make_table(stems[unique_idx], True, counts, np.zeros_like(counts))
    unique_idx = unique_idx[counts > 1]
    counts = counts[counts > 1]
    context_idx, repeats = _sum_by_key(stems[unique_idx], counts - 1)
    ngrams = make_table(keys[unique_idx], False, counts, np.zeros_like(counts))
    contexts = make_table(
        stems[unique_idx[context_idx]], False, np.zeros_like(repeats), repeats
    )
    return pa.concat_tables([ngrams, contexts])


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the index of one occurrence of each distinct key, then each array's per-key sums."""
    sort_idx = np.argsort(keys)
    bounds = run_bounds(keys[sort_idx])
    return sort_idx[bounds[:-1]], *(
        segment_sums(column[sort_idx], bounds) for column in values
    )


def _build_shards(counts: DataFrame, shard_count: int) -> DataFrame:
    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["key"].to_numpy() % shard_count
            # Sort by count within each shard, since runs of equal values compress well.
            sort_idx = np.lexsort((batch["repeats"], batch["count"], shard_ids))
            columns = {
                name: np.asarray(batch[name])[sort_idx] for name in batch.schema.names
            }
            yield _pack_bucket_rows(shard_ids[sort_idx], **columns)

    schema = "bucket long, key binary, is_word binary, count binary, repeats binary"
    grouped = counts.mapInArrow(pack_by_shard, schema).groupBy("bucket")
    return grouped.applyInArrow(_build_shard_row, "shard long, size long, cells binary")


def _build_shard_row(rows: pa.Table) -> pa.Table:
    keys, *values = _unpack_columns(
        rows, key=np.uint64, is_word=bool, count=np.int64, repeats=np.int64
    )
    unique_idx, is_word, counts, repeats = _sum_by_key(keys, *values)
    cells = build_statistics_shard(
        keys[unique_idx],
        np.where(is_word, counts, counts - 1),
        np.where(repeats, counts - repeats, 0),
    )
    return pa.table(
        {"shard": rows["bucket"][:1], "size": [len(cells)], "cells": [cells.tobytes()]}
    )


def _score_by_broadcast(
    rows: DataFrame, model: LanguageModel, score: Scorer
) -> DataFrame:
    """Score rows against a broadcast filter and materialize them with a unique `serial` ID."""
    sizes = dict(model.shards.select("shard", "size").collect())
    bounds = lengths_to_bounds(
        [sizes.get(shard, 1) for shard in range(model.shard_count)]
    )
    cells = np.zeros(bounds[-1], np.uint64)
    for shard, _, shard_bytes in model.shards.toLocalIterator():
        cells[bounds[shard] : bounds[shard + 1]] = np.frombuffer(shard_bytes, np.uint64)
    broadcast_cells = model.shards.sparkSession.sparkContext.broadcast(cells)

    def score_texts(texts: pa.Array) -> pa.Array:
        return score(
            Tokens(texts), partial(probe_statistics, broadcast_cells.value, bounds)
        )

    scores = make_text_udf(score_texts, _SCORES_SCHEMA, _SCORING_BYTES)("text")
    scored_df = rows.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return materialize(
        scored_df.withColumn("serial", F.monotonically_increasing_id()), "scores"
    )


def _score_by_shards(rows: DataFrame, model: LanguageModel, score: Scorer) -> DataFrame:
    """Score rows like `_score_by_broadcast`, with each task holding one shard or chunk at a time."""
    spark, pass_dfs = rows.sparkSession, []
    num_chunks = (
        rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _SCORING_BYTES + 1
    rows = rows.withColumn(
        "piece", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_chunks))
    )
    for pass_idx in range(min(_TURNS, num_chunks)):
        chunks_df = rows.filter(F.col("piece") % _TURNS == pass_idx).repartition(
            "piece"
        )
        scored_df = _score_chunks(chunks_df, model, score)
        row_id = F.monotonically_increasing_id() * _TURNS + pass_idx
        with short_lived_shuffles(spark):
            pass_dfs.append(
                materialize(scored_df.withColumn("serial", row_id), "scores")
            )
    return reduce(DataFrame.union, pass_dfs)


def _score_chunks(rows: DataFrame, model: LanguageModel, score: Scorer) -> DataFrame:
    """Score each chunk (`piece`) of rows. Responses preserve request order, so they omit keys."""
    order = model.order
    shard_count = model.shard_count

    def prepare_lookups(chunk: pa.Table) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Return the chunk's tokens, sorted distinct keys, and indices that sort keys by shard."""
        tokens = Tokens(chunk["text"].combine_chunks())
        ngrams = [
            keys[tokens.depth >= depth] for depth, keys in enumerate(tokens.keys(order))
        ]
        keys = np.sort(np.concatenate(ngrams).view(np.int64))
        keys = keys[run_bounds(keys)[:-1]]
        return tokens, keys, np.argsort(keys % shard_count, kind="stable")

    def build_requests(chunk: pa.Table) -> pa.Table:
        _, keys, sort_idx = prepare_lookups(chunk)
        requests = pa.table(
            _pack_bucket_rows(keys[sort_idx] % shard_count, data=keys[sort_idx])
        )
        return requests.append_column(
            "asker", pa.repeat(chunk["piece"][0], len(requests))
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, keys, sort_idx = prepare_lookups(chunk)
        codes = np.empty((2, len(keys)), np.uint8)
        codes[:, sort_idx] = _unpack_columns(
            responses.sort_by("bucket"), count=np.uint8, successors=np.uint8
        )

        def probe(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            key_idx = lookup_sorted(
                keys, np.arange(len(keys)), query_keys.view(np.int64), -1
            )
            return tuple(decode_counts(codes[:, key_idx] * (key_idx >= 0)))

        return chunk.select(["doc_id", "copies"]).append_column(
            "scores", score(tokens, probe)
        )

    # Duplicate rows hash to the same chunk, so score them once and restore the copies afterwards.
    deduped_df = rows.groupBy("piece", "doc_id", "text").agg(
        F.count("*").alias("copies")
    )
    requests_df = deduped_df.groupBy("piece").applyInArrow(
        build_requests, "bucket long, data binary, asker long"
    )
    cogrouped = deduped_df.groupBy("piece").cogroup(
        _probe_shards(requests_df, model.shards).groupBy("asker")
    )
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, copies long, scores struct<{_SCORES_SCHEMA}>"
    scored_df = cogrouped.applyInArrow(score_chunk, schema)
    scored_df = scored_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return scored_df.select("doc_id", "scores.*")


def _probe_shards(requests_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    """Look up `count` and `successors` for packed keys by streaming requests against each shard."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            for start, end in pairwise(run_bounds(batch["bucket"].to_numpy()).tolist()):
                rows = batch[start:end]
                shard = batch["bucket"][start].as_py()
                if not rows["asker"][0].is_valid:
                    shard_cache = {shard: rows["data"][0].as_py()}
                    rows = rows[1:]
                cells = np.frombuffer(shard_cache.get(shard, bytes(8)), np.uint64)
                payloads = rows["data"].to_pylist()
                keys = np.frombuffer(b"".join(payloads), np.uint64)
                stats = probe_statistics(cells, np.array([0, len(cells)]), keys)
                count, successors = map(encode_counts, stats)
                row_idx = owners(
                    lengths_to_bounds([len(payload) // 8 for payload in payloads])
                )
                codes = _pack_bucket_rows(
                    row_idx, count=count, successors=successors
                ).columns[1:]
                names = ["asker", "bucket", "count", "successors"]
                yield pa.record_batch([rows["asker"], rows["bucket"], *codes], names)

    cells_df = shards_df.selectExpr(
        "shard AS bucket", "cells AS data", "bigint(NULL) AS asker"
    )
    combined_df = cells_df.union(requests_df).repartition("bucket")
    combined_df = combined_df.sortWithinPartitions("bucket", F.asc_nulls_first("asker"))
    return combined_df.mapInArrow(
        probe_partition, "asker long, bucket long, count binary, successors binary"
    )


def _collect_frequent_words(
    vocab_df: DataFrame, max_words: int
) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Return the sorted keys and counts of up to `max_words` top words, and the count cutoff."""
    histogram = vocab_df.groupBy(F.length(F.bin("count"))).count().collect()
    num_words, min_count = 0, 1
    for bit_length, count in sorted(histogram, reverse=True):
        num_words += count
        if num_words > max_words:
            min_count = 1 << bit_length
            break
    frequent_words = (
        vocab_df.filter(F.col("count") >= min_count).toArrow().sort_by("key")
    )
    return (
        frequent_words["key"].to_numpy(),
        frequent_words["count"].to_numpy(),
    ), min_count


def _adjust_for_rare_words(scored_df: DataFrame, rare_words_df: DataFrame) -> DataFrame:
    """Correct the baseline score for in-vocabulary words that were initially scored as unknown."""
    occurrences_df = scored_df.select("serial", F.explode("rare").alias("key"))
    matched_df = salted_join(occurrences_df, rare_words_df, ["key"])
    adjustments_df = matched_df.groupBy("serial").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 1)).alias("gain")
    )
    return scored_df.join(adjustments_df, "serial", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("found", F.lit(0))).alias(
            "n_known"
        ),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        "score",
    )
