"""What conversations share: a trie of all their beginnings.

Every node of the trie is a beginning that at least one conversation has. Each
node tells how many conversations start that way, how they go on, and how much
text a cache of shared beginnings would save below it.

Conversations become paths: a digest and a length for every turn, some twenty
bytes. Sorted paths are cut into shards, so that a beginning common to very
many conversations is spread over many tasks. A shard is written as balanced parentheses, one
pair a node in depth-first order, with the running excess of opening ones and its minima over
blocks. Finding the closing parenthesis delimits a node's subtree, ranks of
leaf pairs count its leaves, and differences of cumulative arrays give
conversations and savings. Only the spines that neighbouring shards share,
the nodes on both sides of a cut, have to be merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.llm.text_arrays import returns_memory
from changejoin.sources.sinks import write_and_read

#: About so many turns make a shard.
SHARD_TURNS = 500_000
#: Bytes of a path for each turn: a digest, then the length of the text.
ENTRY, DIGEST = 20, 16
BLOCK = 64
NOTHING_SHA256 = hashlib.sha256(b"").hexdigest()

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
NODE_SCHEMA = ("shard int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_bytes long, ends_sha256 string, spine binary, parent_spine binary")


class Parentheses:
    """Balanced parentheses, given as steps of 1 and -1, that find the partner of each opening one."""

    def __init__(self, steps: np.ndarray):
        self.levels, values = [], np.cumsum(steps, dtype=np.int32)
        while True:
            blocks = np.full((-(-len(values) // BLOCK), BLOCK), np.iinfo(np.int32).max, np.int32)
            blocks.flat[:len(values)] = values
            self.levels.append(blocks)
            if len(blocks) == 1:
                break
            values = blocks.min(axis=1)

    def _first_at_most(self, level: int, start: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The first place from `start` on whose excess, or least excess, is at most `most`."""
        block = start // BLOCK
        fits = (self.levels[level][block] <= most[:, None]) & (np.arange(BLOCK) >= (start % BLOCK)[:, None])
        found = block * BLOCK + fits.argmax(axis=1)
        if len(beyond := np.flatnonzero(~fits.any(axis=1))):
            block = self._first_at_most(level + 1, block[beyond] + 1, most[beyond])
            found[beyond] = block * BLOCK + (self.levels[level][block] <= most[beyond, None]).argmax(axis=1)
        return found

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        excess = self.levels[0].reshape(-1)
        parts = [opens[i:i + 16_384] for i in range(0, len(opens), 16_384)]
        return np.concatenate([self._first_at_most(0, p, excess[p] - 1) for p in parts])


def _shared_turns(entries: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the one before; 0 for the first."""
    both = np.concatenate([[0], np.minimum(sizes[1:], sizes[:-1])])
    ends = np.cumsum(both)
    turn = np.arange(ends[-1]) - np.repeat(ends - both, both)
    here = np.repeat(starts, both) + turn
    before = np.repeat(np.concatenate([[0], starts[:-1]]), both) + turn
    differ = np.flatnonzero((entries[here] != entries[before]).any(axis=1))
    first = np.searchsorted(differ, ends - both)
    unlike = np.append(differ, ends[-1])[first]
    return np.minimum(unlike - (ends - both), both)


def _trie(shard: pa.Table) -> pa.Table:
    """The nodes of one shard from its distinct paths; paths of no conversation are those of the neighbours."""
    shard = shard.sort_by("path").combine_chunks()
    number, paths = shard["shard"][0].as_py(), shard["path"].chunk(0)
    offsets = np.frombuffer(paths.buffers()[1], np.int32)[paths.offset:paths.offset + len(paths) + 1] // ENTRY
    entries = np.frombuffer(paths.buffers()[2] or b"", np.uint8)
    entries = entries[:len(entries) // ENTRY * ENTRY].reshape(-1, ENTRY)
    starts, sizes, convs = offsets[:-1].astype(np.int64), np.diff(offsets).astype(np.int64), shard["n"].to_numpy()
    shared = _shared_turns(entries, starts, sizes)
    own = np.flatnonzero(convs > 0)
    # Spines reach this deep; the root is shared with any neighbour.
    spine_before = shared[own[0]] if own[0] > 0 else -1
    spine_after = shared[-1] if own[-1] < len(paths) - 1 else -1
    starts, sizes, convs, shared = starts[own], sizes[own], convs[own], shared[own]
    ids, digests = shard["conv_id"].to_numpy()[own], shard["ends_sha256"].take(pa.array(own)).to_numpy()

    # Nodes in depth-first order: each path adds those that it doesn't share with the one before.
    from_depth = np.concatenate([[0], shared[1:] + 1])
    added = sizes - from_depth + 1
    last = np.cumsum(added) - 1  # the node at which each path ends
    path = np.repeat(np.arange(len(own)), added)
    depth = np.arange(len(path)) - np.repeat(last + 1 - added, added) + np.repeat(from_depth, added)
    turn = np.maximum(starts[path] + depth - 1, 0)
    lengths = entries[turn, DIGEST:].astype(np.int64) @ (1 << np.array([24, 16, 8, 0])) if len(entries) else np.zeros(len(path), np.int64)
    lengths[0] = 0

    closed = np.append(sizes[:-1] - shared[1:], sizes[-1] + 1)
    steps = np.repeat(np.tile([1, -1], len(own)), np.stack([added, closed], axis=1).reshape(-1))
    opens = np.flatnonzero(steps == 1)
    closes = Parentheses(steps).find_close(opens)
    end = np.cumsum(steps == 1)[closes]  # a subtree is the nodes from its top up to here

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[:-1]

    leaf = steps[opens + 1] == -1
    leaf[-1] &= spine_after < sizes[-1]  # the next shard may go on where this one ends
    here = np.zeros(len(path), np.int64)
    here[last] = convs
    n_convs = below(here)
    first_path, end_path = np.searchsorted(last, np.arange(len(path))), np.searchsorted(last, end)
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([first_path, end_path], axis=1).reshape(-1))[::2]

    # A node's parent is the last node before it that is one turn shorter.
    by_depth = np.lexsort([np.arange(len(path)), depth])
    keys = depth[by_depth] * len(path) + by_depth
    parent = by_depth[np.searchsorted(keys, (depth - 1) * len(path) + np.arange(len(path))) - 1]
    inherited = (path == 0) & (depth <= spine_before)  # counted by the shard before
    counted = np.flatnonzero(~inherited & (depth > 0))
    children = np.bincount(parent[counted], minlength=len(path))

    spine = np.full(len(path), None, object)
    on_last = np.flatnonzero(closes >= len(steps) - sizes[-1] - 1)
    for nodes, start in ((np.flatnonzero(inherited), starts[0]), (on_last[depth[on_last] <= spine_after], starts[-1])):
        for i in nodes:
            spine[i] = hashlib.md5(entries[start:start + depth[i]].tobytes()).digest()
    ends = np.full(len(path), None, object)
    ends[last] = digests
    columns = [np.full(len(path), number), depth, smallest, smallest[parent], n_convs, children, below(leaf),
               below(n_convs * lengths - np.where(inherited, 0, lengths)), ends, spine,
               np.where(depth > 0, spine[parent], None)]
    fields = [(c.split(" ")[0], {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split(" ")[1]])
              for c in NODE_SCHEMA.split(", ")]
    return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, from rows sorted by path and id: conversations, smallest id, digest of all ids."""
    def row():
        return path, n, conv_id, ids.hexdigest()

    path, n, conv_id, ids = None, 0, None, None
    for batch in batches:
        done = []
        for next_path, first_id, count, text in zip(*(c.to_pylist() for c in batch.columns)):
            if next_path == path:
                n += count
                ids.update(b"," + text.encode())
            else:
                if n:
                    done.append(row())
                path, n, conv_id, ids = next_path, count, first_id, hashlib.sha256(text.encode())
        if done:
            yield _distinct_rows(done)
    if n:
        yield _distinct_rows([row()])


def _distinct_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["path", "n", "conv_id", "ends_sha256"])


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All distinct beginnings of conversations, a row for each.

    `turns` has conv_id, turn, role and text; a conversation's turns count in the
    order of `turn`, null first, equal ones in a fixed order of their contents.
    A null role or text counts as empty. `conversations` may name further
    conv_ids, which have no turns. Rows without a conv_id are left out.

    Returns conv_id (the smallest that starts this way), depth (turns; 0 for
    the root), parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (beginnings in the subtree that none continues), saved_bytes (text that all
    but one conversation repeat, summed over the subtree) and ends_sha256
    (digest of the comma-joined ids of conversations that end here). No
    conversations give no rows; other columns aren't read.

    A conversation is one row of twenty bytes a turn, so it can have a hundred million turns.
    """
    run = new_run_dir(spark, "prefix-trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    entry = F.concat(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", entry.alias("entry")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    paths = write_and_read(spark, rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["entry"], "")).alias("path")), f"{run}/paths")
    total = paths.agg(F.sum(F.length("path") / ENTRY)).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int((total or 0) // shard_turns) + 1)

    # Ids of equal conversations are joined up in stretches, so that no task needs all of them at once.
    equal = (paths.groupBy("path", F.shiftright("conv_id", 16).alias("stretch"))
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    distinct = (equal.repartitionByRange(shards, "path").sortWithinPartitions("path", "stretch").select("path", "conv_id", "n", "ids")
                .mapInArrow(_distinct, "path binary, n long, conv_id long, ends_sha256 string").withColumn("shard", F.spark_partition_id()))
    distinct = write_and_read(spark, distinct, f"{run}/distinct")
    # One row a shard: the paths next to its own.
    order = W.orderBy("shard")
    cuts = distinct.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("near"))
    cuts = cuts.select("shard", F.explode("near").alias("path")).where("path IS NOT NULL")
    nodes = write_and_read(spark, distinct.unionByName(cuts.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
                           .groupBy("shard").applyInArrow(_trie, NODE_SCHEMA), f"{run}/nodes")

    spines = nodes.where("spine IS NOT NULL")
    merged = write_and_read(spark, spines.groupBy("spine").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_spine").alias("parent_spine"),
        F.max("ends_sha256").alias("ends_sha256"), *(F.sum(c).alias(c) for c in COUNTS)), f"{run}/spines")
    parents = merged.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("parent_conv_id"))
    # By shard as well, since every shard has nodes right below the root.
    of_shard = spines.select("shard", F.col("spine").alias("parent_spine")).join(parents, "parent_spine")
    inner = nodes.where("spine IS NULL")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(NOTHING_SHA256)).alias("ends_sha256")]
    root = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return (inner.where("parent_spine IS NULL").withColumn("parent_conv_id", root).select(columns)
            .union(inner.where("parent_spine IS NOT NULL").drop("parent_conv_id").join(of_shard, ["shard", "parent_spine"]).select(columns))
            .union(merged.join(parents, "parent_spine", "left").select(columns)))
