"""Store forests too large for one process as a table of bounded-size subtrees.

The ``crown`` column identifies a group of trees, whose roots are in the row where ``leaf`` is
`TOP_SUBTREE_ID`. Every other subtree extends one ``leaf`` of that top subtree, and its values are
added to the leaf's value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from plumbline.operators.lookup import join_lookup
from plumbline.operators.trees.ensemble import TreeEnsemble, build_feature_matrix
from plumbline.session import checkpoint, ship_package

SUBTREE_SCHEMA = (
    "crown int, leaf int, n_nodes int, roots array<int>, feature array<int>, "
    "threshold array<double>, children array<int>, value array<double>"
)
TOP_SUBTREE_ID = -1
# A subtree that receives more rows than this is replicated across several tasks.
VISITS_PER_TASK = 100_000


def build_subtree_table(
    group_id: int, leaf_ids: Sequence[int], subtrees: Sequence[TreeEnsemble]
) -> pa.Table:
    """Build `SUBTREE_SCHEMA` rows for the subtrees that extend ``leaf_ids`` in one tree group."""
    metadata = {
        "crown": [group_id] * len(subtrees),
        "leaf": leaf_ids,
        "n_nodes": list(map(len, subtrees)),
    }
    columns = {name: pa.array(values, pa.int32()) for name, values in metadata.items()}
    for name in ("roots", "feature", "threshold", "children", "value"):
        dtype = np.float64 if name in ("threshold", "value") else np.int32
        columns[name] = pa.array(
            [getattr(subtree, name).ravel().astype(dtype) for subtree in subtrees]
        )
    return pa.table(columns)


def collect(subtrees_df: DataFrame) -> TreeEnsemble:
    """Merge all subtrees into one ensemble on the driver. Callers must check the node count first."""
    table = subtrees_df.toArrow()
    groups = defaultdict(dict)
    for key, subtree in zip(
        table.select(["crown", "leaf"]).to_pylist(), _iter_subtrees(table)
    ):
        groups[key["crown"]][key["leaf"]] = subtree
    ensembles = [
        group.pop(TOP_SUBTREE_ID).graft(dict(sorted(group.items())))
        for _, group in sorted(groups.items())
    ]
    return TreeEnsemble.join(ensembles)


def with_leaf_sum(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_features: int,
    subtrees_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the sum of all tree predictions from ``feature_cols``.

    Each row is scored against every top subtree, then against the subtrees of the leaves it reaches.
    """
    ship_package(df.sparkSession)
    max_group_id, max_leaf_id = subtrees_df.agg(F.max("crown"), F.max("leaf")).first()
    indexed_df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    group_ids = explode(sequence(lit(0), lit(max_group_id))).alias("crown")
    top_input_df = indexed_df.select(
        "_row", *feature_cols, group_ids, lit(TOP_SUBTREE_ID).alias("leaf")
    )
    scored_df = _evaluate_subtrees(
        top_input_df,
        feature_cols,
        n_features,
        subtrees_df,
        report_leaves=max_leaf_id > TOP_SUBTREE_ID,
    )
    if max_leaf_id > TOP_SUBTREE_ID:
        scored_df = checkpoint(scored_df)
        leaf_input_df = scored_df.select(
            "_row", *feature_cols, "crown", explode("leaves").alias("leaf")
        )
        scored_df = scored_df.union(
            _evaluate_subtrees(
                leaf_input_df,
                feature_cols,
                n_features,
                subtrees_df,
                report_leaves=False,
            )
        )
    # Sum as decimal so the result does not depend on aggregation order.
    leaf_sum = (
        F.sum(col("value").cast("decimal(38, 18)")).cast("double").alias(output_col)
    )
    return indexed_df.join(scored_df.groupBy("_row").agg(leaf_sum), "_row").drop("_row")


def _evaluate_subtrees(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_features: int,
    subtrees_df: DataFrame,
    report_leaves: bool,
) -> DataFrame:
    """Score each row against its subtree, dropping rows that have no matching subtree.

    ``value`` holds the prediction. ``leaves`` lists the leaves reached if ``report_leaves`` is set.
    """
    passthrough_cols = ["_row", *feature_cols, "crown"]

    def score_group(input_table: pa.Table, subtree_table: pa.Table) -> pa.Table:
        (trees,) = _iter_subtrees(subtree_table)
        matrix = build_feature_matrix(
            input_table.select(feature_cols).columns, n_features
        )
        roots = trees.roots if report_leaves else []
        leaves = np.array(
            [trees.leaves(matrix, root) for root in roots], np.int32
        ).T.ravel()
        leaves_per_row = pa.ListArray.from_arrays(
            np.arange(len(input_table) + 1) * len(roots), leaves
        )
        scored_table = input_table.select(passthrough_cols).append_column(
            "value", [trees.predict(matrix)]
        )
        return scored_table.append_column("leaves", leaves_per_row)

    subtree_id = expr("shiftleft(bigint(crown), 32) + leaf")
    df, subtrees_df = (
        side.withColumn("piece", subtree_id) for side in (df, subtrees_df)
    )
    replica_counts_df = checkpoint(
        df.groupBy("piece")
        .agg(ceil(count("*") / VISITS_PER_TASK).alias("copies"))
        .join(subtrees_df, "piece", "left_semi")
    )
    row_salt = pmod(xxhash64("_row"), "copies")
    all_salts = explode(sequence(lit(0), col("copies") - 1))
    salted_df = join_lookup(df, replica_counts_df, "piece").withColumn("copy", row_salt)
    replicated_df = join_lookup(subtrees_df, replica_counts_df, "piece").withColumn(
        "copy", all_salts
    )
    schema = (
        f"{df.select(passthrough_cols).schema.toDDL()}, value double, leaves array<int>"
    )
    cogrouped = salted_df.groupBy("piece", "copy").cogroup(
        replicated_df.groupBy("piece", "copy")
    )
    return cogrouped.applyInArrow(score_group, schema)


def _iter_subtrees(table: pa.Table) -> Iterator[TreeEnsemble]:
    for row in zip(
        *table.select(["roots", "feature", "threshold", "children", "value"]).columns
    ):
        roots, feature, threshold, children, value = (
            list_scalar.values.to_numpy() for list_scalar in row
        )
        yield TreeEnsemble(roots, feature, threshold, children.reshape(-1, 2), value)
