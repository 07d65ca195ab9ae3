"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from plumbline.llm.tables import drop_materialized, salted_join, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, component_id)`` for all nodes except each component's smallest id.

    ``pairs`` is an edge list with two id columns. The steps never increase the edge count and
    shorten paths geometrically. They use aggregations and salted joins, so high-degree nodes do
    not cause task skew.
    """
    input_edges = pairs.toDF("one", "other").where("one != other")
    edges = materialize(
        input_edges.select(
            greatest("one", "other").alias("doc_id"),
            least("one", "other").alias("component_id"),
        ).distinct()
    )
    steps = itertools.cycle((_small_star, _large_star))
    while not (unsettled := materialize(_find_unconverged_nodes(edges))).isEmpty():
        previous_edges = edges
        edges = materialize(next(steps)(edges, unsettled).distinct())
        drop_materialized(previous_edges, unsettled)
    drop_materialized(unsettled)
    return edges


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their smallest neighbour."""
    symmetric_edges = edges.toDF("node", "neighbour").union(
        edges.select("component_id", "doc_id")
    )
    return (
        symmetric_edges.groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
        .where("smallest < node AND degree > 1")
    )


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    nodes = unsettled.withColumnRenamed("node", "component_id")
    joined = salted_join(
        edges, nodes, ["component_id"], weight="degree", spread_by="doc_id", how="left"
    )
    return joined.select(
        "doc_id", coalesce("smallest", "component_id").alias("component_id")
    )


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its smallest neighbour."""
    nodes = unsettled.withColumnRenamed("node", "doc_id")
    joined = salted_join(
        edges, nodes, ["doc_id"], weight="degree", spread_by="component_id", how="left"
    )
    should_reconnect = col("smallest") < col("component_id")
    return joined.select(
        when(should_reconnect, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("doc_id"),
        coalesce("smallest", "component_id").alias("component_id"),
    )
