from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carespine.functions import calendar, fields, names
from carespine.functions.indel import (
    distance_matrix,
    char_count_signatures,
    paired_distances,
)
from carespine.functions.similarity import name_similarity
from carespine.functions.slots import present_slots, primary_code
from tests.support import brute

TEXTS = st.text("AB 1Zé𠮷", max_size=12) | st.text("ABC", min_size=60, max_size=70)

FIELD_CASES = {
    fields.zip5: {
        "004170001": "00417",
        " 60601-0000": "60601",
        "6-0-601": "60601",
        "123": "123",
        "\t12345": "\t1234",
        "": "",
        None: "",
    },
    fields.tin_status: {
        "<UNAVAIL>": "suppressed_unavail",
        " n/a ": "suppressed_unavail",
        "": "suppressed_unavail",
        None: "suppressed_unavail",
        "\tNA": "present_unexpected",
        "000000001": "present_unexpected",
    },
    fields.address_key: {"2 Oak Ave., #4 ": "2 OAK AVE 4", "...": "", None: ""},
    fields.place_key: {" élan ": "ÉLAN", "  ": None, None: None},
    fields.blank_to_null: {"": None, " ": " ", None: None},
    names.match_name: {
        "The Elm & Oak Group, Inc.": "ELM OAK",
        "Incline Corporate Care P.C.": "INCLINE CORPORATE CARE P C",
        "Clínica_2 LLC": "CL NICA 2",
        "Straße": "STRASSE",
        "the group of associates": "",
        None: "",
    },
    names.name_key: {"Oak of Elm 2 oak": "2 ELM OAK OAK", "": "", None: ""},
}


def evaluate_column(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize(
    "function", FIELD_CASES, ids=lambda function: function.__name__
)
def test_text_functions(spark, function):
    cases = FIELD_CASES[function]
    rows = [(text,) for text in cases]
    assert evaluate_column(spark, "text string", rows, function("text")) == list(
        cases.values()
    )


def test_person_name_is_empty_rather_than_null(spark):
    rows = [("Ada", "Ash"), (None, " Ash "), ("Ada\t", ""), (None, None)]
    full_names = evaluate_column(
        spark, "a string, b string", rows, fields.person_name("a", "b")
    )
    assert full_names == ["Ada Ash", "Ash", "Ada\t", ""]


def test_code_label_requires_exact_match(spark):
    label_col = fields.code_label(
        F.col("code"), fields.ENTITY_LABELS, fields.UNKNOWN_ENTITY
    )
    labels = evaluate_column(
        spark, "code string", [("1",), ("2",), (" 2",), (None,)], label_col
    )
    assert labels == [
        "Individual (Type 1)",
        "Organization (Type 2)",
        "Unknown",
        "Unknown",
    ]


def test_is_digits_requires_full_match_of_ascii_digits(spark):
    rows = [("007",), ("007\n",), ("00７",), ("07",), (None,)]
    results = evaluate_column(
        spark, "text string", rows, fields.is_digits(F.col("text"), 3)
    )
    assert results == [True, False, False, False, False]


def test_primary_code_uses_first_flagged_code_or_falls_back_to_first_slot(spark):
    columns = [
        "taxonomy_code_2",
        "taxonomy_switch_2",
        "taxonomy_code_9",
        "taxonomy_switch_9",
    ]
    cases = {
        ("A", "N", "B", "Y"): "B",
        ("A", "Y", "B", "Y"): "A",
        ("", "Y", "B", "Y"): "B",
        ("A", None, "B", "y"): "A",
        ("", None, "B", "N"): None,
    }
    schema = ", ".join(f"{column} string" for column in columns)
    code_col = primary_code(present_slots(columns))
    assert evaluate_column(spark, schema, list(cases), code_col) == list(cases.values())


def test_week_and_day_boundaries_use_utc(spark):
    timestamp_parts = [(2026, 1, 5), (2026, 1, 4, 23, 59), (1969, 12, 31, 12)]
    rows = [(datetime(*parts, tzinfo=timezone.utc),) for parts in timestamp_parts]
    week_starts = evaluate_column(
        spark, "at timestamp", rows, calendar.week_start("at")
    )
    assert week_starts == [date(2026, 1, 5), date(2025, 12, 29), date(1969, 12, 29)]
    day_ceil_col = F.date_from_unix_date(calendar.utc_day_ceil("at"))
    days = evaluate_column(spark, "at timestamp", rows, day_ceil_col)
    assert days == [date(2026, 1, 5), date(2026, 1, 5), date(1970, 1, 1)]


def test_name_similarity(spark):
    rows = [
        ("ELM", "ELM"),
        ("ELM CARE", "ELK CARE"),
        ("A", "B"),
        ("", "ELM"),
        (None, None),
    ]
    scores = evaluate_column(
        spark, "a string, b string", rows, name_similarity("a", "b")
    )
    assert scores == [100.0, 87.5, 0.0, None, None]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=6))
def test_paired_distances_match_brute_force_and_respect_signature_lower_bound(pairs):
    left = [pair[0] for pair in pairs]
    right = [pair[1] for pair in pairs]
    expected = [brute.indel_distance(*pair) for pair in pairs]
    assert paired_distances(left, right).tolist() == expected
    lower_bounds = np.bitwise_count(
        char_count_signatures(left) ^ char_count_signatures(right)
    ).sum(axis=1)
    assert all(lower_bounds <= expected)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4), st.lists(TEXTS, max_size=4))
def test_distance_matrix_matches_brute_force(left, right):
    expected = [[brute.indel_distance(a, b) for b in right] for a in left]
    assert distance_matrix(left, right).tolist() == expected
