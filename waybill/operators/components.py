"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from waybill.operators.joins import null_safe_join
from waybill.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its component. Root nodes are omitted.

    ``edges`` must have two columns of non-null node ids. Each iteration is materialized to the shared
    scratch directory, and converged components are excluded from later iterations.
    """
    scratch = Scratch(edges.sparkSession, "components").until_exit()
    endpoint_cols = edges.columns
    active_edges = (
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .where(F.col("node") != F.col("root"))
        .distinct()
    )
    active_edges = scratch.stage(active_edges)
    converged_dfs = []
    while True:
        observation = Observation()
        flagged_edges = _flag_unconverged_edges(_small_star(_large_star(active_edges)))
        flagged_edges = scratch.stage(
            flagged_edges.observe(observation, F.count_if("is_open").alias("open"))
        )
        converged_dfs.append(flagged_edges.where(~F.col("is_open")))
        if not observation.get["open"]:
            return reduce(DataFrame.union, converged_dfs).select("node", "root")
        active_edges = flagged_edges.where("is_open").select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the minimum node that the root points to, if any."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return null_safe_join(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other roots to that node's minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        null_safe_join(edges, min_roots, ["node"])
        .select(src.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _flag_unconverged_edges(edges: DataFrame) -> DataFrame:
    """Add ``is_open``, which is false when the root has no outgoing edges and its children have no other edges."""
    sources = edges.select("node", F.lit(1).alias("outgoing"))
    destinations = edges.select("root", F.lit(0))
    unconverged_nodes = (
        sources.union(destinations)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("outgoing").alias("outgoing"))
        .where((F.col("degree") > 1) & (F.col("outgoing") > 0))
        .select("node")
    )
    unconverged_roots = (
        null_safe_join(edges, unconverged_nodes, ["node"], "left_semi")
        .select(
            F.explode(F.array("node", "root")).alias("root"),
            F.lit(True).alias("is_open"),
        )
        .distinct()
    )
    return null_safe_join(edges, unconverged_roots, ["root"], "left").fillna(
        False, "is_open"
    )
