"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rowtide.operators.skew import lookup_join
from rowtide.storage.scratch import materialize


def connected_components(
    raw_edges: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Find the connected components of the graph given by the `left` and `right` edge columns.

    Each iteration merges every node into the node with the lowest hash within two hops. A star
    graph therefore takes one iteration and a path of n nodes about log n. The graph shrinks by a
    constant factor each time, so the total cost is a small multiple of the first iteration's.

    Args:
        store: Materializes each intermediate result by writing it and reading it back.

    Returns:
        `node`, `component` (its minimum node ID) and `size`, for each node connected to another.
    """
    edges = store(_normalize_edges(raw_edges))
    mappings = [_find_representatives(edges, seed=0, store=store)]
    while not (edges := store(_contract_edges(edges, mappings[-1]))).isEmpty():
        mappings.append(_find_representatives(edges, seed=len(mappings), store=store))

    # Compose the mappings in reverse order so that each of the larger ones is joined only once.
    labels = mappings.pop()
    while mappings:
        merged = _with_representative(mappings.pop(), labels, of="leader")
        labels = store(merged.select("node", col("new_leader").alias("leader")))

    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, ["leader"]).select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    endpoints = [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def _find_representatives(
    edges: DataFrame, seed: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each `node` to its representative (`leader`), the lowest-hash node within two hops."""

    def select_min_hash(df: DataFrame, *candidate_columns: str) -> DataFrame:
        candidates = df.withColumn("node", explode(array("left", "right")))
        candidates = candidates.withColumn("leader", explode(array(*candidate_columns)))
        representative = min_by("leader", xxhash64(lit(seed), "leader"))
        return store(candidates.groupBy("node").agg(representative.alias("leader")))

    one_hop = select_min_hash(edges, "left", "right")
    return select_min_hash(
        _with_edge_representatives(edges, one_hop), "new_left", "new_right"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabeled = _with_edge_representatives(edges, representatives)
    return _normalize_edges(
        relabeled.selectExpr("new_left AS left", "new_right AS right")
    )


def _with_edge_representatives(
    edges: DataFrame, representatives: DataFrame
) -> DataFrame:
    # Keep the original endpoints through both joins so that rows stay distinct and can be salted.
    return _with_representative(
        _with_representative(edges, representatives, of="left"),
        representatives,
        of="right",
    )


def _with_representative(
    df: DataFrame, representatives: DataFrame, of: str
) -> DataFrame:
    """Add `new_<of>`: the representative of the node in column `of`, defaulting to the node."""
    output_column = f"new_{of}"
    mapping = representatives.select(
        col("node").alias(of), col("leader").alias(output_column)
    )
    return lookup_join(df, mapping, [of]).withColumn(
        output_column, coalesce(output_column, of)
    )
