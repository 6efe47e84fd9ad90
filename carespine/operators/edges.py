"""Edge list operations: resolving endpoint ids, symmetrizing edges and computing degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.joins import many_to_many_join
from carespine.operators.skew import find_skewed_values
from carespine.runtime.threads import run_in_parallel


def resolve_edges(edges: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Deduplicate the edges and left-join each endpoint to its lookup table.

    `lookups` maps an id column of `edges` to a table with that column. An unmatched id yields
    nulls, and an id with several matches yields one row per match. Inputs are deduplicated before
    the joins, which would multiply duplicates, so the result is already distinct.
    """
    lookups = {
        id_col: lookup.filter(F.col(id_col).isNotNull())
        for id_col, lookup in lookups.items()
    }
    skewed_edge_ids, skewed_lookup_ids = run_in_parallel(
        edges.sparkSession,
        lambda: find_skewed_values(*[edges.select(id_col) for id_col in lookups]),
        lambda: find_skewed_values(
            *[lookup.select(id_col) for id_col, lookup in lookups.items()]
        ),
    )
    resolved = edges.distinct()
    for id_col, lookup in lookups.items():
        resolved = many_to_many_join(
            resolved,
            lookup.distinct(),
            [id_col],
            keep_unmatched=True,
            heavy_left=skewed_edge_ids,
            heavy_right=skewed_lookup_ids,
        )
    return resolved


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column table in both directions, as `node` and `neighbour`."""
    return edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the `degree` of each `node` in a two-column table of undirected edges."""
    return symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))
