"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.frames import join_totals
from costweave.sources.workspace import checkpoint_rows


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two integer columns. Root nodes have no output row of their own. The number
    of iterations is logarithmic in component size. Neighbourhoods are aggregated and joined, never
    collected, so high-degree nodes do not become a bottleneck.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = _deduplicate_edges(edges)
    while not _is_star_forest(edges):
        edges = _deduplicate_edges(_small_star(_large_star(edges)))
    return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_rows(edges.filter(F.col("node") != F.col("root")).distinct())


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(name)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_totals(edges, _min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_totals(edges, _min_neighbours(edges, "node"), "node")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
