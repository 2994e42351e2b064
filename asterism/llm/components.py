"""Connected components via distributed union-find, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.frames import SizedFrame, materialize, materialize_with_size


def connected_components(
    edges: DataFrame, prior_roots: SizedFrame | None = None
) -> SizedFrame:
    """Return ``(node, root)`` for each non-root node in the two-column ``edges``.

    A component's root is its minimum node. Each iteration hooks every node to its minimum smaller
    neighbour, compresses paths by pointer jumping, and contracts the edges onto the roots. Any two
    iterations at least halve the number of nodes that still have an edge. Neighbours are reduced
    with partial aggregation and never collected, so node degree is unbounded. Every iteration is
    materialized to limit recomputation after an executor is lost.

    ``prior_roots`` is a previous result to update incrementally with the new edges.
    """
    edges = edges.toDF("high", "low")
    forests = [prior_roots] if prior_roots else []
    edges = (
        _contract_edges(edges, prior_roots)
        if prior_roots
        else _cross_component_edges(edges)
    )
    while not forests or not edges.isEmpty():
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        forests.append(_compress_paths(materialize_with_size(parents)))
        edges = _contract_edges(edges, forests[-1])

    roots = forests.pop()
    for forest in reversed(forests):
        rerooted = with_root(forest.frame, roots, "root", "root")
        roots = materialize_with_size(rerooted.unionByName(roots.frame))
    return roots


def with_root(
    df: DataFrame, roots: SizedFrame, node_col: str, root_col: str
) -> DataFrame:
    """Set ``root_col`` to each node's root, defaulting to the node itself if not in ``roots``."""
    lookup = roots.joinable.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(root_col, F.coalesce("_root", node_col)).drop("_root")


def _contract_edges(edges: DataFrame, roots: SizedFrame) -> DataFrame:
    for endpoint_col in ("high", "low"):
        edges = with_root(edges, roots, endpoint_col, endpoint_col)
    return materialize(_cross_component_edges(edges).distinct())


def _cross_component_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("greatest(high, low) AS high", "least(high, low) AS low")
    return ordered.filter("high <> low")


def _compress_paths(forest: SizedFrame) -> SizedFrame:
    while not forest.frame.join(
        forest.joinable.selectExpr("node AS root"), "root"
    ).isEmpty():
        forest = materialize_with_size(with_root(forest.frame, forest, "root", "root"))
    return forest
