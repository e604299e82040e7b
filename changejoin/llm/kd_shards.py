"""Cutting a corpus into shards of nearly equal bytes with a k-d tree.

Documents are points in a space of metadata: size, source, language and id.
A node of the tree is split along its widest dimension, at the weighted median
of the bytes below it, until every leaf holds its share. Documents that are
alike in metadata therefore land in the same shard, while shards stay equal.

Only histograms of a fixed size reach the Spark driver: per node and pass
`BINS` sums of bytes. Equal texts share one point, so they stay together; a
group of copies too heavy for that is first dealt into lighter points by id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from changejoin.config import new_run_dir
from changejoin.sources.sinks import write_and_read

BINS = 4096
#: A coordinate is a level of metadata and, below it, a hash that tells equal levels apart.
LEVEL_BITS, HASH_BITS = 20, 32
#: Bytes that a record takes besides its text.
OVERHEAD = 16
#: A group of copies heavier than this share of a shard is dealt into several points.
HEAVY = 0.01
#: Rows that one task numbers at most, about.
ROWS_PER_RUN = 1_000_000


def _hashed_level(c: Column) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(1 << LEVEL_BITS))


def _coordinates(dims: int) -> list[Column]:
    tie = F.pmod(F.xxhash64("text_key", "size", "part"), F.lit(1 << HASH_BITS))
    return [(F.col(f"d{i}") * F.lit(1 << HASH_BITS) + tie).alias(f"c{i}") for i in range(dims)]


class _Node:
    """A node of the tree: the number of shards below it and, once cut, its two halves."""

    def __init__(self, name: int, shards: int):
        self.name, self.shards = name, shards
        self.dim = self.cut = self.left = self.right = None

    def column(self) -> Column:
        """The name of the leaf that a point belongs to."""
        if self.cut is None:
            return F.lit(self.name)
        return F.when(F.col(f"c{self.dim}") < F.lit(self.cut), self.left.column()).otherwise(self.right.column())

    def leaves(self) -> list["_Node"]:
        return [self] if self.cut is None else self.left.leaves() + self.right.leaves()


def _cut_level(points: DataFrame, open_nodes: list[_Node], dims: int) -> None:
    """Split every open node at its weighted quantile, all in the same passes."""
    at = points.where(F.col("node").isin([n.name for n in open_nodes]))
    extent = {r["node"]: r for r in at.groupBy("node").agg(
        F.sum("weight").alias("weight"),
        *[f(f"c{i}").alias(f"{s}{i}") for i in range(dims) for f, s in ((F.min, "lo"), (F.max, "hi"))]).collect()}
    search = {}
    for node in open_nodes:
        node.dim, node.cut = 0, 0
        if r := extent.get(node.name):  # else no point is below it and any cut will do
            node.dim = max(range(dims), key=lambda i: ((r[f"hi{i}"] >> HASH_BITS) - (r[f"lo{i}"] >> HASH_BITS), -i))
            share = r["weight"] * (node.shards // 2) / node.shards
            search[node] = (r[f"lo{node.dim}"], r[f"hi{node.dim}"] + 1, share)
    while search:
        # The bin of a point within the range still searched at its node.
        steps = {n: -(-(hi - lo) // BINS) for n, (lo, hi, _) in search.items()}
        value, bin_ = F.lit(None).cast("long"), F.lit(None).cast("long")
        for n, (lo, hi, _) in search.items():
            c, here = F.col(f"c{n.dim}"), F.col("node") == n.name
            value = F.when(here & (c >= lo) & (c < hi), c).otherwise(value)
            bin_ = F.when(here, F.floor((F.col("v") - lo) / steps[n])).otherwise(bin_)
        bins = (at.select("node", "weight", value.alias("v")).where("v IS NOT NULL")
                .groupBy("node", bin_.alias("bin"))
                .agg(F.sum("weight").alias("weight"), F.min("v").alias("first"), F.max("v").alias("last")).collect())
        for n, (lo, hi, share) in list(search.items()):
            mine = sorted((r for r in bins if r["node"] == n.name), key=lambda r: r["first"])
            for r in mine:
                if r["weight"] < share and r is not mine[-1]:
                    share -= r["weight"]
                    continue
                if r["first"] == r["last"]:  # one point: it goes to the side that this leaves more even
                    n.cut = r["first"] + (1 if share * 2 >= r["weight"] else 0)
                    del search[n]
                else:
                    search[n] = (r["first"], r["last"] + 1, share)
                break


def kd_shards(spark: SparkSession, docs: DataFrame, shards: int | None = None,
              target_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text",
              source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Put every row of `docs` into a shard.

    Give the number of `shards`, or `target_bytes` per shard to derive it.
    Returns id, size (UTF-8 bytes of the text plus a fixed overhead),
    text_crc32, shard and slot (position in the shard, without gaps).

    A null text has no bytes; null metadata counts as a value of its own. An
    empty table gives an empty result. Rows of equal text share a shard unless
    their group alone weighs more than a hundredth of one.
    """
    run = new_run_dir(spark, "kd-shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long") + OVERHEAD
    rows = write_and_read(spark, docs.select(
        F.col(id_col).alias("id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        F.least(F.lit((1 << LEVEL_BITS) - 1), (F.log2(size) * F.lit((1 << LEVEL_BITS) / 40)).cast("long")).alias("d0"),
        _hashed_level(F.col(source_col)).alias("d1"), _hashed_level(F.col(lang_col)).alias("d2"),
        _hashed_level(F.col(id_col)).alias("d3")), f"{run}/rows")
    dims = 4
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    if shards is None:
        shards = max(1, math.ceil((total["bytes"] or 0) / (target_bytes or 1 << 30)))

    heavy = max(1.0, (total["bytes"] or 0) / shards * HEAVY)
    groups = write_and_read(spark, rows.groupBy("text_key", "size").agg(
        F.count("*").alias("n"), *[F.min(f"d{i}").alias(f"d{i}") for i in range(dims)])
        .withColumn("parts", F.least("n", F.ceil(F.col("n") * F.col("size") / heavy))), f"{run}/groups")
    points = (groups.withColumn("weight", F.col("n") * F.col("size") / F.col("parts"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("weight", *_coordinates(dims)))

    root, names, level = _Node(0, shards), 1, 0
    points = points.withColumn("node", F.lit(root.name))
    while open_nodes := [n for n in root.leaves() if n.shards > 1]:
        points = write_and_read(spark, points, f"{run}/level-{level}")
        _cut_level(points, open_nodes, dims)
        below = F.col("node")
        for n in open_nodes:
            n.left, n.right = _Node(names, n.shards // 2), _Node(names + 1, n.shards - n.shards // 2)
            below = F.when(F.col("node") == n.name,
                           F.when(F.col(f"c{n.dim}") < n.cut, n.left.name).otherwise(n.right.name)).otherwise(below)
            names += 2
        points, level = points.withColumn("node", below), level + 1
    for shard, leaf in enumerate(root.leaves()):
        leaf.name = shard

    placed = (rows.select("id", "size", "text_crc32", "text_key")
              .join(groups, ["text_key", "size"])
              .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
              .select("id", "size", "text_crc32", *_coordinates(dims))
              .select("id", "size", "text_crc32", root.column().alias("shard"),
                      F.pmod(F.xxhash64("id"), F.lit(1 + total["n"] // ROWS_PER_RUN)).alias("run")))
    placed = write_and_read(spark, placed, f"{run}/placed")
    # Numbers without gaps: each run of a shard starts where those before it end.
    starts = (placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
              .select("shard", "run", (F.sum("n").over(W.partitionBy("shard").orderBy("run")) - F.col("n")).alias("start")))
    slot = F.row_number().over(W.partitionBy("shard", "run").orderBy("id")) - 1
    return (placed.withColumn("in_run", slot).join(starts, ["shard", "run"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("in_run")).cast("long").alias("slot")))
