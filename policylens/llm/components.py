"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.config import cut_lineage


def _stars(links: DataFrame, smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node:
    the larger neighbours, or the smaller ones and the node itself."""
    if smaller:
        near = links
    else:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(least, "a")
    if smaller:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    else:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node that has a
    link in ``links`` (columns ``a`` and ``b``, both longs).

    Works in rounds that turn every neighbourhood into a star around its smallest
    node; a round's minima are partial aggregates, so a node with very many links is
    never gathered.  The number of rounds grows with the logarithm of the longest
    path.  Links to itself and null ends are ignored; no links give no rows.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = cut_lineage(_stars(_stars(links, smaller=False), smaller=True))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
