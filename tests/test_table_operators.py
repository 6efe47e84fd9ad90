import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from carespine.operators.dedup import deduplicate_by_key
from carespine.operators.edges import resolve_edges
from carespine.operators.joins import many_to_many_join, salted_join
from carespine.operators.rollup import (
    DistinctCount,
    DistinctList,
    OrderedList,
    attach_rollups,
    roll_up,
)
from carespine.operators.sequence import with_sequence_columns
from carespine.operators.skew import find_skewed_keys
from carespine.runtime.scratch import materialize
from tests.support.compare import assert_same_table, to_sorted_rows
from tests.support.sessions import FORCE_SPLIT_CONF, configured

# The "hot" key and the null key each account for 40% of the rows.
KEYS = ["hot"] * 4 + [None] * 4 + ["", "cold"]
SKEWED_ROWS = [(KEYS[i % 10], i * 37 % 101) for i in range(100)]


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(SKEWED_ROWS, "key string, number int")


def test_deduplicate_by_key_sorts_nulls_last_regardless_of_input_order(spark):
    rows = [
        ("k", None, "a"),
        ("k", "b", None),
        ("k", "b", "z"),
        (None, "x", "y"),
        (None, "y", "x"),
    ]
    for seed in range(2):
        shuffled_rows = random.Random(seed).sample(rows, len(rows))
        df = spark.createDataFrame(shuffled_rows, "key string, a string, b string")
        assert to_sorted_rows(deduplicate_by_key(df, ["key"])) == [
            ("k", "b", "z"),
            (None, "x", "y"),
        ]


def test_only_keys_above_threshold_are_skewed(spark, skewed):
    assert not find_skewed_keys(skewed, ["key"])
    with configured(spark, FORCE_SPLIT_CONF):
        skewed_rows_df = skewed.filter(
            find_skewed_keys(skewed, ["key"]).contains(["key"])
        )
        assert to_sorted_rows(skewed_rows_df.select("key").distinct()) == [
            ("hot",),
            (None,),
        ]


def test_salting_spreads_skewed_key_across_partitions(spark):
    df = spark.range(3000).select(F.lit("hot").alias("key"), "id").repartition(2)
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    with configured(spark, {**FORCE_SPLIT_CONF, "spark.sql.shuffle.partitions": "16"}):
        joined_df = salted_join(materialize(df, "rows"), lookup_df, ["key"])
        partition_sizes = Counter(
            to_sorted_rows(joined_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    rows = [("hot", 1), ("hot", 2), (None, 3), ("", 4), ("absent", 5)]
    right_df = spark.createDataFrame(rows, "key string, value int")
    with configured(spark, FORCE_SPLIT_CONF):
        assert_same_table(
            salted_join(skewed, right_df, ["key"], how),
            skewed.join(right_df, "key", how),
        )


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_with_different_skewed_keys_per_side(
    spark, skewed, any_scale, how
):
    rows = [(key, n) for key in ("cold", None) for n in range(30)] + [
        ("hot", 0),
        ("hot", 1),
    ]
    right_df = spark.createDataFrame(rows, "key string, value int")
    joined_df = many_to_many_join(
        skewed, right_df, ["key"], keep_unmatched=how == "left"
    )
    assert_same_table(joined_df, skewed.join(right_df, "key", how))


def test_row_number_lag_and_lead_continue_across_slices(skewed, any_scale):
    def expected_value(number):
        return number if number % 3 else None

    expected = []
    for key, rows in groupby(sorted(SKEWED_ROWS, key=repr), lambda row: row[0]):
        numbers = sorted((number for _, number in rows), reverse=True)
        values = [None, *map(expected_value, numbers), None]
        expected += [
            (key, n, i + 1, values[i], values[i + 2]) for i, n in enumerate(numbers)
        ]

    value_col = F.expr("IF(number % 3 > 0, number, NULL)")
    sequenced_df = with_sequence_columns(skewed, ["key"], [F.desc("number")], value_col)
    assert Counter(to_sorted_rows(sequenced_df)) == Counter(expected)


def test_rollups_are_complete_and_ordered(spark, any_scale):
    hot_key_rows = [(i % 7, f"v{i % 11}") for i in range(60)]
    rows = [("hot", *row) for row in hot_key_rows] + [
        ("hot", 0, None),
        (None, 1, "x"),
        ("few", 1, "a; b"),
    ]
    rows += [("nulls", slot, None) for slot in range(20)]
    measures = [
        OrderedList("ordered", "value", by="slot"),
        DistinctList("distinct", "value"),
        DistinctCount("count", "value"),
    ]
    df = spark.createDataFrame(rows, "key string, slot int, value string")
    keys_df = spark.createDataFrame(
        [("hot",), ("few",), ("nulls",), ("none",)], "key string"
    )
    expected_ordered = "; ".join(value for _, value in sorted(hot_key_rows))
    assert to_sorted_rows(
        attach_rollups(keys_df, [roll_up(df, "key", measures)], "key")
    ) == [
        ("few", "a; b", "a; b", 1),
        (
            "hot",
            expected_ordered,
            "; ".join(sorted({value for _, value in hot_key_rows})),
            11,
        ),
        ("none", "", "", 0),
        ("nulls", "", "", 0),
    ]


def test_resolve_edges_fans_out_keeps_unmatched_and_deduplicates(spark, any_scale):
    edges_df = spark.createDataFrame(
        [("a", "x")] * 20 + [("b", None)], "source string, target string"
    )
    sources_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2)], "source string, one int"
    )
    targets_df = spark.createDataFrame(
        [("x", 7), (None, 8)], "target string, other int"
    )
    resolved_df = resolve_edges(edges_df, {"source": sources_df, "target": targets_df})
    assert to_sorted_rows(resolved_df) == [
        ("a", "x", 1, 7),
        ("a", "x", 2, 7),
        ("b", None, None, None),
    ]
