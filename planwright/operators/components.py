"""Connected components by alternating star contractions.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink
geometrically, the number of edges never grows, and a node's neighbours are only aggregated to
their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.operators.joins import lookup_join
from planwright.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null columns. Root nodes have no output row of their own.
    """
    endpoint_cols = edges_df.columns
    links_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links_df = materialize(links_df.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(_large_star(links_df)))
    return links_df


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = links_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees_df.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def _large_star(links_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    parents_df = links_df.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    joined_df = lookup_join(links_df, parents_df, ["root"])
    return joined_df.select("node", F.coalesce("parent", "root").alias("root"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_roots_df = links_df.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(links_df, min_roots_df, ["node"])
        .select(source, "least")
        .toDF("node", "root")
        .distinct()
    )
