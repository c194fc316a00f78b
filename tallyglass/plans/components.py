"""Connected components via large-star/small-star (Kiveris et al., 2014), in a logarithmic number of rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from tallyglass.plans.skew import salted_join
from tallyglass.sources.storage import new_scratch_path, write_version


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of ``node`` and its neighbours, to each edge from ``node`` to ``other``.

    The join is salted to handle high-degree nodes.
    """
    return salted_join(
        edges,
        edges.groupBy("node").agg(least("node", F.min("other")).alias("least")),
        ["node"],
    )


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the minimum of its component. Roots themselves are omitted."""
    scratch_path = new_scratch_path(pairs.sparkSession, "components")
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    ).filter("node != other")
    edges = write_version(edges.distinct(), scratch_path)
    while True:
        # The graph has converged to stars when no node has multiple outgoing edges or is both a source and a target.
        endpoints = edges.select("node", lit(True).alias("leaves")).union(
            edges.select("other", lit(False))
        )
        node_status = endpoints.groupBy("node").agg(
            (bool_or("leaves") & (count("*") > 1)).alias("tangled")
        )
        if node_status.filter("tangled").isEmpty():
            return edges.toDF("node", "root")
        symmetric_edges = _with_min_neighbour(
            edges.union(edges.select("other", "node"))
        )
        edges = write_version(
            symmetric_edges.filter("other > node")
            .select("other", "least")
            .toDF(*edges.columns),
            scratch_path,
        )
        source_node = when(col("other") == col("least"), col("node")).otherwise(
            col("other")
        )
        edges = write_version(
            _with_min_neighbour(edges)
            .select(source_node, "least")
            .toDF(*edges.columns)
            .distinct(),
            scratch_path,
        )
