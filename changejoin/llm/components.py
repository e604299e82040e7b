"""Connected components of a graph of links, as repeated joins.

Alternates two rewiring steps until nothing changes: every node's larger
neighbours are tied to its smallest one, then its smaller neighbours are. The
number of rounds grows with the logarithm of the longest chain, the edges
never outnumber the links, and each round is stored, so no round depends on
executors that held an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.sources.sinks import write_and_read


def _rewire(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or else smaller) neighbours of each node to its smallest one."""
    both = edges if not larger else edges.union(edges.select("b", "a")).toDF("a", "b")
    # Edges run from the larger node a to the smaller node b.
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = both.join(smallest, "a")
    if larger:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
    return out.where("a <> b").distinct()


def components(spark: SparkSession, links: DataFrame, path: str) -> DataFrame:
    """For links (a, b) of ids: node and component, the smallest id it is tied to.

    Ids without a link aren't listed. Rounds are stored below `path`.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before, step = write_and_read(spark, edges, f"{path}/edges-0"), None, 0
    while True:
        step += 1
        edges = write_and_read(spark, _rewire(_rewire(edges, True), False), f"{path}/edges-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
