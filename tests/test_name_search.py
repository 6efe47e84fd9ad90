"""Test the similarity join and nearest-name search against brute-force scoring of all pairs."""

import random
from functools import cache

import pytest

from carespine.operators.name_join import join_similar_names
from carespine.operators.nearest import find_nearest_names
from tests.support import brute
from tests.support.compare import to_sorted_rows

# Lengths near the boundaries where the candidate filters change segment count or strategy.
NAME_LENGTHS = [1, 3, 4, 8, 11, 19, 25, 40, 64, 78, 82, 120]


def generate_name_variants(seed):
    """Generate random (block, name) pairs, inserting or deleting up to about 20% of each name."""
    base_rng = random.Random(0)
    edit_rng = random.Random(seed)
    names = {("a", ""), (None, "A")}
    for length in NAME_LENGTHS:
        base_chars = base_rng.choices("ABCDEFZ 19", k=length)
        for _ in range(9):
            chars = list(base_chars)
            for _ in range(edit_rng.randrange(2 + length // 5)):
                position = edit_rng.randrange(len(chars) + 1)
                if edit_rng.random() < 0.5:
                    chars.insert(position, edit_rng.choice("ABX"))
                else:
                    del chars[position : position + 1]
            names.add((edit_rng.choice("aaaab"), "".join(chars)))
    return [
        *sorted(names, key=repr),
        ("small", "ELM CARE"),
        (f"only{seed}", "ELM CARE"),
    ]


LEFT = generate_name_variants(1)
RIGHT = generate_name_variants(2)


@cache
def all_scores():
    return [
        (left_block, left_key, right_key, brute.score(left_key, right_key))
        for left_block, left_key in LEFT
        for right_block, right_key in RIGHT
        if left_block and left_block == right_block and left_key and right_key
    ]


@pytest.mark.parametrize("threshold", [0, 75, 84, 88, 91.5, 95, 100])
def test_join_similar_names_returns_exactly_the_pairs_meeting_threshold(
    spark, any_scale, threshold
):
    left_df = spark.createDataFrame(LEFT, "block string, left_key string")
    right_df = spark.createDataFrame(RIGHT, "block string, right_key string")
    matches_df = join_similar_names(left_df, right_df, ["block"], threshold).drop(
        "whole_score"
    )
    assert to_sorted_rows(matches_df) == sorted(
        pair for pair in all_scores() if pair[3] >= threshold
    )


def test_threshold_is_inclusive(spark):
    left_df = spark.createDataFrame([(1, "ABCDEFGHIJK")], "block int, left_key string")
    right_df = spark.createDataFrame(
        [(1, "ABCDEFGHIJKXYZ")], "block int, right_key string"
    )
    matches_df = join_similar_names(left_df, right_df, ["block"], 88)
    assert to_sorted_rows(matches_df.select("match_score", "whole_score")) == [
        (88.0, 88)
    ]


def test_find_nearest_names_returns_best_match_and_breaks_ties_by_lowest_id(
    spark, any_scale
):
    right_ids = {key: f"id{i * 31 % 127:03d}" for i, key in enumerate(RIGHT)}
    best_matches = {}
    for block, left, right, score in all_scores():
        best_matches[block, left] = min(
            best_matches.get((block, left), (1, "")), (-score, right_ids[block, right])
        )

    left = spark.createDataFrame(LEFT, "block string, left_key string")
    right = spark.createDataFrame(
        [(*key, right_ids[key]) for key in RIGHT],
        "block string, right_key string, right_id string",
    )
    expected = sorted(
        (*key, right_id, -neg_score)
        for key, (neg_score, right_id) in best_matches.items()
    )
    assert (
        to_sorted_rows(
            find_nearest_names(left, right, ["block"]).drop("whole_score", "place")
        )
        == expected
    )
