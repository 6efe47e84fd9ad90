"""Mix sources to target weights by capped water-filling.

A word budget is allocated to sources by weight. A source that would be repeated more than
`max_epochs` times is capped, and the excess is redistributed until no source exceeds its cap.

A source with a target of 2.4 epochs emits each document twice, then samples documents in seeded
hash order for a third copy, up to 0.4 of its words. The cutoff is found from word totals over
successively narrower hash ranges, so no source is sorted and texts are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespine.llm.frames import pack_rows, unpack_rows
from carespine.llm.texts import WHITESPACE_RULE, count_words, make_text_udf
from carespine.operators.joins import lookup_join
from carespine.runtime.scratch import materialize

# Each pass splits a source's remaining hash range into 2 ** STRETCH_BITS buckets.
STRETCH_BITS = 8


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    `weights` takes the table of sources (source, source_size) and returns it with a `weight`
    column. A null or non-positive weight excludes a source. `budget` is the size of the mix as a
    multiple of the corpus; if it exceeds the combined caps, every source is allocated its cap.
    """

    weights: Callable[[DataFrame], DataFrame]
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs cannot be negative")


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many times each row of `docs` (doc_id, source, text) appears in the mix.

    Returns doc_id, source, size (word count, split on ASCII whitespace; 0 for null text),
    source_size, target (per source) and copies. A source's sampled word count is within half a
    document of its target. Null is treated as a regular source, and a source with no words
    contributes nothing. Duplicate rows are preserved and sampled together, like one larger
    document. The result depends only on the rows and the seed. Other columns are ignored.
    """
    sizes = _document_sizes(docs, mixture)
    planned = lookup_join(sizes, _source_quotas(sizes, mixture), ["key"])
    copies = _copy_count().alias("copies")
    return planned.select(
        "doc_id", "key.source", "size", "source_size", "target", copies
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row, with all its columns, by the copy count from `plan_mixture`.

    The `epoch` column numbers a row's copies from 0 and replaces any existing column of that name.
    """
    quotas = _source_quotas(_document_sizes(docs, mixture), mixture)
    rows = lookup_join(
        pack_rows(docs, key=F.struct("source"), draw=_sampling_key(mixture)),
        quotas,
        ["key"],
    )
    rows = rows.select(
        "row", F.posexplode(F.array_repeat(F.lit(True), _copy_count().cast("int")))
    )
    return unpack_rows(rows, epoch=F.col("pos"))


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` to a materialized table with `source_size` and `weight`."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    fill_level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * fill_level >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * fill_level, cap))
        fill_level = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_key(mixture: Mixture) -> Column:
    """Return the seeded hash that orders documents for sampling."""
    return F.xxhash64(F.lit(mixture.seed), "doc_id", "text")


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def _document_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each row's word count (`size`) and sampling key (`draw`).

    The source is wrapped in the struct `key` to make joins on it null-safe.
    """

    def count_batch_words(texts: pa.Array) -> pa.Array:
        return pa.array(count_words(texts, WHITESPACE_RULE))

    sizes = docs.select(
        "doc_id",
        F.struct("source").alias("key"),
        make_text_udf(count_batch_words, "long")("text").alias("size"),
        _sampling_key(mixture).alias("draw"),
    )
    return materialize(sizes, "sizes")


def _source_quotas(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target, full `epochs`, and inclusive extra-copy cutoff `last_draw`."""
    sources = sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources = materialize(mixture.weights(sources), "sources")
    targets = allocate_targets(sources, mixture.budget, mixture.max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = targets.select(
        F.struct("source").alias("key"), "source_size", "target", epochs.alias("epochs")
    )
    remainders = quotas.selectExpr("key", "target - epochs * source_size AS wanted")
    return materialize(
        quotas.join(_sampling_cutoffs(sizes, remainders), "key", "left"), "quotas"
    )


def _sampling_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's cumulative word count is closest to `wanted`."""
    words = F.col("words")
    cumulative_words = F.sum(words).over(Window.partitionBy("key").orderBy("stretch"))
    for shift in reversed(range(0, 64, STRETCH_BITS)):
        sizes = sizes.select(
            "key", "size", "draw", F.shiftright("draw", shift).alias("stretch")
        )
        buckets = sizes.groupBy("key", "stretch").agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
        remainders = buckets.join(remainders.select("key", "wanted"), "key")
        remainders = remainders.withColumn(
            "wanted", F.col("wanted") - (cumulative_words - words)
        )
        remainders = materialize(
            remainders.filter("wanted > 0 AND wanted <= words"), "crossings"
        )
        if remainders.filter("first < last").isEmpty():
            break
        cutoff_bucket_docs = lookup_join(
            sizes, remainders.select("key", "stretch"), ["key", "stretch"]
        )
        sizes = materialize(cutoff_bucket_docs, "sizes")
    return remainders.selectExpr(
        "key", "IF(wanted > words / 2, last, last - 1) AS last_draw"
    )
