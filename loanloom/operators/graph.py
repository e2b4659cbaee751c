"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond". Links always point from a node to a
smaller ``parent``. Each step redirects links to the minimum neighbour, so long chains shrink geometrically
and no component is ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import salted_join
from loanloom.sources.workspace import materialize


def _aggregate_neighbours(links: DataFrame) -> DataFrame:
    """For each endpoint, compute the minimum of itself and its neighbours, and its parent and link counts."""
    return (
        links.withColumn("end", F.explode(F.array("node", "parent")))
        .groupBy("end")
        .agg(
            F.min("parent").alias("least"),
            F.count_if(F.col("end") == F.col("node")).alias("n_parents"),
            F.count("*").alias("n_links"),
        )
    )


def _with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    return salted_join(
        _aggregate_neighbours(links).select(F.col("end").alias(join_key), "least"),
        links,
        join_key,
        "inner",
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        _with_min_neighbour(links, "parent")
        .select("node", F.col("least").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's link to its minimum parent, and relink its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_min_neighbour(links, "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another node, labelled with the minimum node of its ``component``.

    ``edges`` must have two columns. Edge direction, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    links = materialize(
        oriented_edges.filter(F.col("node") != F.col("parent")).distinct(), "links"
    )
    while (
        not _aggregate_neighbours(links)
        .filter("n_parents > 0 AND n_links > 1")
        .isEmpty()
    ):
        for step in (_large_star, _small_star):
            links = materialize(step(links), "links")
    return links.union(links.select("parent", "parent").distinct()).toDF(
        "node", "component"
    )
