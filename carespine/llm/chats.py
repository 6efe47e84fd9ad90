"""Deduplicate cumulative chat logs and render them for training, using only DataFrame functions.

A service that logs the full conversation on every request produces many snapshots of it, each a
prefix of the next. Every turn gets a rolling 128-bit prefix hash. A conversation whose final hash
matches a non-final hash of another is a snapshot, and an anti-join drops it.

Deduplication shuffles only hashes. Conversations are split into parts with a bounded number of
turns, linked by one summary row per part, so even a very long conversation is distributed across
tasks regardless of how its turns are numbered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespine.operators.joins import lookup_join
from carespine.operators.sequence import with_sequence_columns
from carespine.operators.skew import find_skewed_keys
from carespine.runtime.scratch import materialize

TURNS_PER_PART = 1_000

_TURN_KEYS = ["conv_id", "order"]
_PART_KEYS = ["conv_id", "part"]
_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text (ChatML by default), and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation in `turns` (conv_id, turn, role, text), dropping prefix snapshots.

    Conversations are compared by role and text in turn order, ignoring the actual turn numbers.
    Among exact duplicates, the smallest conv_id is kept. Returns conv_id, part, n_turns, n_copies
    (the number of identical conversations), text and learned_spans: the `start` and exclusive `end`
    character offsets of each `learned_role` message. There is one row per `turns_per_part` turns,
    so nearly all conversations have only part 0. Concatenating the parts gives the full text.

    Duplicate rows count once. Distinct rows sharing a turn number are all kept and ordered
    deterministically by content. Null turn numbers sort first. A null role becomes "unknown" and a
    null text becomes empty. Rows with a null conv_id are dropped. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.md5(role), text)))
    messages = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.struct("turn", digest.alias("digest")).alias("order"),
        role.alias("role"),
        text.alias("text"),
    )
    indexed_turns = _index_turns(messages, turns_per_part)
    sorted_turns = F.sort_array(F.collect_set(F.struct("order", "role", "text")))
    parts = (
        _with_parts(messages, indexed_turns)
        .groupBy(*_PART_KEYS)
        .agg(sorted_turns.alias("turns"))
    )
    return _render_parts(
        parts.join(_maximal_parts(_prefix_hashes(indexed_turns)), _PART_KEYS), template
    )


def _index_turns(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each distinct turn a part, an offset within it and a position-dependent hash."""
    skewed_keys = find_skewed_keys(messages, ["conv_id"])
    turns = with_sequence_columns(
        messages.select(*_TURN_KEYS).distinct(),
        ["conv_id"],
        ["order"],
        F.lit(True),
        skewed_keys,
    )
    turn_index = F.col("position") - 1
    indexed_turns = turns.select(
        *_TURN_KEYS,
        F.floor(turn_index / turns_per_part).alias("part"),
        (turn_index % turns_per_part).alias("place"),
        F.isnull("following").alias("is_last"),
        *(
            F.xxhash64(F.lit(lane), "position", "order.digest").alias(lane)
            for lane in _LANES
        ),
    )
    return materialize(indexed_turns, "turns")


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `prefix`: the cumulative XOR of the conversation's turn hashes."""
    preceding_parts = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = preceding_parts.rowsBetween(Window.unboundedPreceding, -1)
    carries = turns.groupBy(*_PART_KEYS).agg(
        *(
            F.bit_xor(F.bit_xor(lane)).over(preceding_parts).alias(f"{lane}_carry")
            for lane in _LANES
        )
    )

    def cumulative_xor(lane: str) -> Column:
        local_xor = F.bit_xor(lane).over(
            Window.partitionBy(*_PART_KEYS).orderBy("place")
        )
        return local_xor.bitwiseXOR(F.coalesce(f"{lane}_carry", F.lit(0))).alias(lane)

    prefix = F.struct(*map(cumulative_xor, _LANES)).alias("prefix")
    prefixes = turns.join(carries, _PART_KEYS).select(
        *_PART_KEYS, "place", "is_last", prefix
    )
    return materialize(prefixes, "prefixes")


def _with_parts(messages: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `part` column. The lookup shuffles text only for multi-part conversations."""
    multi_part_ids = turns.filter("part = 1 AND place = 0").select("conv_id")
    single_part = lookup_join(
        messages, multi_part_ids, ["conv_id"], "left_anti"
    ).withColumn("part", F.lit(0))
    multi_part = lookup_join(
        messages, multi_part_ids, ["conv_id"], "left_semi"
    ).dropDuplicates(_TURN_KEYS)
    return single_part.unionByName(
        multi_part.join(turns.select(*_TURN_KEYS, "part"), _TURN_KEYS)
    )


def _maximal_parts(prefixes: DataFrame) -> DataFrame:
    final_hashes = prefixes.filter("is_last").groupBy("prefix")
    final_hashes = final_hashes.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("NOT is_last").select("prefix").distinct()
    maximal_convs = final_hashes.join(proper_prefixes, "prefix", "left_anti").drop(
        "prefix"
    )
    return (
        prefixes.filter("place = 0").select(*_PART_KEYS).join(maximal_convs, "conv_id")
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(render_header(turn), turn["text"], F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(render_header(turn))
        end = start + F.length(turn["text"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.learned_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.after_text)).alias("length"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0), F.array())
    initial = initial.cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return parts.select(
        *_PART_KEYS,
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate("turns", initial, accumulate_spans)["spans"].alias("learned_spans"),
    )
