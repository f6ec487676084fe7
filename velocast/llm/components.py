"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.sources.store import cut_lineage

MAX_ROUNDS = 60


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or not larger) neighbours on its smallest one."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = F.least("a", F.min("b").over(Window.partitionBy("a")))
    hung = links.select("a", "b", lowest.alias("low"))
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = hung.select("a", F.col("low").alias("b"))
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns (id, component).

    links has two columns of one orderable type, a row per undirected link;
    repeated links, links in both directions and links from a node to itself
    are harmless, links with a null end are ignored. A component is named by
    its smallest node. Nodes without a link to another node have no row.

    Alternates the two star operations until each component is one star. Only
    two sums per round reach the driver, each round ends in a checkpoint, and
    a node with very many neighbours is read as a stream, never held.
    """
    a, b = links.columns[:2]
    kind = links.schema[a].dataType
    # Each round reads the links more than once, and they may be costly to find.
    now = cut_lineage(links.select(F.col(a).alias("a"), F.col(b).cast(kind).alias("b")).where("a <> b").distinct())
    before = None
    for _ in range(MAX_ROUNDS):
        now = cut_lineage(_stars(_stars(now, larger=True), larger=False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = now.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
