"""Similarity scores (0-100) for name keys, and a cheap bound that prunes most pairs.

The score is 100 * (1 - d / n), where n is the total length of both keys and d is their indel
distance: the minimum number of character insertions and deletions that turn one into the other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from carespine.functions.fields import null_to_empty
from carespine.functions.indel import char_count_signatures, paired_distances

_SIGNATURE_SCHEMA = StructType().add("low", LongType()).add("high", LongType())


def indel_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the indel distance between two strings, treating null as ''."""

    @F.arrow_udf(LongType())
    def indel(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            paired_distances(left_texts.to_numpy(False), right_texts.to_numpy(False))
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    return indel.asNondeterministic()(null_to_empty(left), null_to_empty(right))


def similarity_score(distance: Column, total_length: Column) -> Column:
    """Compute a pair's score from its distance and total length; null if both strings are empty."""
    return 100 * (1 - F.try_divide(distance, total_length))


def whole_score(distance: Column, total_length: Column) -> Column:
    """Compute the score rounded down, using integer division to avoid floating-point error."""
    return F.call_function("div", 100 * (total_length - distance), total_length).cast(
        "int"
    )


def name_similarity(left_key: Column | str, right_key: Column | str) -> Column:
    """Return the similarity score of two name keys, or null if either is empty."""
    left_length = F.length(left_key)
    right_length = F.length(right_key)
    score = similarity_score(
        indel_distance(left_key, right_key), left_length + right_length
    )
    return F.when((left_length > 0) & (right_length > 0), score)


def char_count_signature(key: Column | str) -> Column:
    """Encode a key's character counts as a struct of two bigints, `low` and `high`.

    The Hamming distance between two signatures is a lower bound on the keys' indel distance.
    """

    @F.arrow_udf(_SIGNATURE_SCHEMA)
    def compute_signatures(keys: pa.Array) -> pa.Array:
        low, high = char_count_signatures(keys.to_numpy(False)).view(np.int64).T
        return pa.StructArray.from_arrays(
            [pa.array(low), pa.array(high)], ["low", "high"]
        )

    return compute_signatures(null_to_empty(key))
