"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` in either order. Two steps alternate
    until nothing changes: each node links its larger neighbours to its
    smallest neighbour, then its smaller ones. Links only ever grow fewer, and
    long chains shrink by half at a time. Each round is saved by a reliable
    checkpoint, so a lost executor costs one round. Nodes without links are
    not listed.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (before := _signature(links)):
        around = _both_ways(links)
        nearest = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = around.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(nearest, "a")
        links = smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
        links = links.filter("a != b").distinct().checkpoint()
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(links.select(F.col("b"), F.col("b")).distinct())
