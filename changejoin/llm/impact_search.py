"""Exact top-k search by inner product, over an index ordered by impact.

Vectors of integers are indexed in blocks. For each dimension a block lists its
vectors by component; those of about equal impact, the component's size, form a
segment. The segments of high impact, which make up nearly all of the vectors'
length, are added up first, for a whole block of queries at once. What the
others can still add to a score is limited by their length. So it is proven which
vectors can be among the best: their possible scores reach the k-th best exact
score found so far. Only those are then scored exactly, so the result never
depends on where the segments were divided.

Every block of queries meets every block of the index in a row of its own, of
a few megabytes at most. Tasks keep the k best per query and block, and Spark
merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.llm.text_arrays import returns_memory
from changejoin.sources.sinks import write_and_read

INDEX_ROWS, QUERY_ROWS = 16_384, 256
#: The segments of the lowest impact that together hold so small a part of a block's squared length are its tail.
TAIL_PART = 1 / 64

BLOCK_SCHEMA = "ids binary, width int, kind string, vectors binary, postings binary"


def scaled_components(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if the vector or any component is null or not finite."""
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fit, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(with_postings: bool):
    """Blocks from rows (id, vector); shorter vectors are filled up with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, vectors = table.column(0).to_numpy(), table.column(1).combine_chunks()
        vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
        sizes = np.diff(vectors.offsets.to_numpy())
        rows = np.repeat(np.arange(len(ids)), sizes)
        x = np.zeros((len(ids), max(1, sizes.max())), np.int64)
        x[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
        kind = np.result_type(np.min_scalar_type(min(int(x.min()), -1)), np.min_scalar_type(int(x.max())))
        kind = kind if kind.kind == "i" else np.dtype(np.int64)
        postings = np.argsort(x, axis=0, kind="stable").T.astype(np.uint16).tobytes() if with_postings else b""
        yield pa.RecordBatch.from_pydict({
            "ids": pa.array([ids.astype(np.int64).tobytes()], pa.binary()), "width": pa.array([x.shape[1]], pa.int32()),
            "kind": [kind.str], "vectors": pa.array([x.astype(kind).tobytes()], pa.binary()),
            "postings": pa.array([postings], pa.binary())})
    return pack


class ImpactBlock:
    """One block of the index. Its head is the segments of high impact, its tail the others."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, postings: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = max(int(vectors.max()), -1 - int(vectors.min())) + 1
        listed = np.take_along_axis(vectors.T, postings.astype(np.intp), axis=1).astype(np.float32)
        step = float(self.largest) / 128  # segments are told apart in so many steps
        squares = sum(np.bincount((np.abs(x) / step).astype(np.uint8), np.square(x, dtype=float), 256) for x in listed)
        edge = step * np.searchsorted(np.cumsum(squares), TAIL_PART * squares.sum(), side="right")
        # Lists run from the lowest component to the highest, so segments of high impact are at both ends.
        self.head, whole, tail = np.zeros(listed.shape, np.float32), np.zeros(len(ids)), np.zeros(len(ids))
        for head, rows, components, column in zip(self.head, postings, listed, vectors.T):
            low = np.searchsorted(components, -edge, side="right")
            high = max(low, np.searchsorted(components, edge))
            head[rows[:low]], head[rows[high:]] = components[:low], components[high:]
            whole += np.square(column, dtype=float)
            tail += np.square(column - head.astype(float))
        # A score differs from the sum over the head by the query's length times this at most: the
        # length of the vector's tail, and the rounding of 32-bit sums.
        self.missing = (np.sqrt(tail) + np.sqrt(whole) * (len(listed) + 8) * 2.0 ** -23).astype(np.float32)
        self._copies = {}

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products, in floating point where that is exact as well and faster."""
        most = int(np.abs(query).max(initial=0)) * self.largest * len(query)
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        if kind not in self._copies:
            self._copies[kind] = self.vectors.astype(kind)
        return (self._copies[kind][rows] @ query.astype(kind)).astype(np.int64)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows and scores of all vectors that can be among its k best, its own aside."""
        for query_id, query, sums in zip(query_ids, queries, self._head_sums(queries)):
            members = self._possible(query, k, self.ids != query_id, sums)
            scores = self.scores(members, query)
            if len(members) > k:
                edge = np.partition(scores, len(scores) - k)[len(scores) - k]
                members, scores = members[scores >= edge], scores[scores >= edge]
            yield members, scores

    def _head_sums(self, queries: np.ndarray) -> np.ndarray:
        """What the head adds to the score of every vector, for all queries at once."""
        return queries.astype(np.float32) @ self.head

    def _possible(self, query: np.ndarray, k: int, others: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
        """Rows that can reach the k-th best exact score among those with the highest sums."""
        if np.count_nonzero(others) <= k:
            return np.flatnonzero(others)
        sums = np.where(others, self._head_sums(query[None])[0] if sums is None else sums, -np.inf)
        top = np.argpartition(sums, len(sums) - k)[len(sums) - k:]
        floor = np.nextafter(np.float32(self.scores(top, query).min()), np.float32(-np.inf))
        return np.flatnonzero(sums + self.missing * np.float32(np.linalg.norm(query.astype(float))) >= floor)


def _matrix(row: dict) -> np.ndarray:
    return np.frombuffer(row["vectors"], np.dtype(row["kind"])).reshape(-1, row["width"])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                known, asked = pair["known"], pair["asked"]
                if pair["part"] != part:  # pairs with the same block of the index follow each other
                    part, vectors = pair["part"], _matrix(known)
                    block = ImpactBlock(np.frombuffer(known["ids"], np.int64), vectors,
                                        np.frombuffer(known["postings"], np.uint16).reshape(vectors.T.shape))
                queries = np.zeros((len(asked["ids"]) // 8, known["width"]), np.int64)
                shared = min(known["width"], asked["width"])
                queries[:, :shared] = _matrix(asked)[:, :shared]
                ids, found = np.frombuffer(asked["ids"], np.int64), []
                for query_id, (rows, scores) in zip(ids, block.search(ids, queries, k)):
                    # Of equal scores the smaller ids stay.
                    best = np.lexsort([block.ids[rows], -scores])[:k]
                    found.append((np.full(len(best), query_id), block.ids[rows[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])
    return search


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20,
          id_col: str = "vec_id", vector_col: str = "vector", index_rows: int = INDEX_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k vectors of the highest inner product with each query, exactly.

    Both tables have an id and an array of integers; a query's own id isn't
    among its results. Returns query_id, rank (from 1), vec_id and score: k rows
    a query, or all others if there are fewer, equal scores in the order of
    ids. Rows without an id, a vector or any of its components take no part. Of rows with the same id
    the one with the smallest vector counts. Missing components count as zero.
    Scores must fit 64-bit integers. An empty table on either side gives an
    empty result; other columns aren't read. `index_rows` (65,536 at most) and
    `query_rows` are how many vectors make a block.
    """
    run = new_run_dir(spark, "impact-index")

    def blocks(table: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        once = write_and_read(spark, rows.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)").groupBy("id").agg(
            F.min("vector").alias("vector")), f"{run}/{name}-rows")
        parts = max(1, -(-once.count() // size))
        packed = (once.repartition(parts).mapInArrow(returns_memory(_pack(name == "index")), BLOCK_SCHEMA)
                  .select(F.struct("*").alias(name), F.spark_partition_id().alias("part")))
        return write_and_read(spark, packed, f"{run}/{name}"), parts

    known, parts = blocks(vectors, "index", index_rows)
    asked, _ = blocks(queries, "queries", query_rows)
    # With fewer index blocks than cores, groups of query blocks get copies of them.
    groups = -(-2 * spark.sparkContext.defaultParallelism // parts)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    known = known.select("part", every(groups).alias("group"), F.col("index").alias("known"))
    asked = asked.select(every(parts).alias("part"), (F.col("part") % groups).alias("group"), F.col("queries").alias("asked"))
    # Blocks are small and their work is not, so they aren't put together by size.
    pairs = (asked.repartition(2 * parts * groups, "part", "group")
             .join(known.repartition(2 * parts * groups, "part", "group"), ["part", "group"]).select("part", "known", "asked"))
    found = pairs.mapInArrow(returns_memory(_search(k)), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
