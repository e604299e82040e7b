"""Exact corpus-wide counts of word n-grams, handed back to the texts that hold them.

A row per n-gram occurrence would be many times the size of the corpus.
Instead, texts are stored in compressed blocks of a few megabytes; each block
sends its distinct hashed n-grams, packed and sorted, to the partitions that
count them, and gets the totals back in the same order. What moves is six
bytes per distinct n-gram of a block and a few bits for its total.

A frequent n-gram arrives at its partition once per block, never once per
occurrence, so no partition grows with the frequency of a word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.llm.text_arrays import returns_memory, slices

#: Text in one block; text whose n-grams one counting partition gets, on average.
BLOCK_BYTES, PART_BYTES = 4_000_000, 12_000_000
#: Bits of a hash that are compared within a partition. Partitions stay the same
#: size as the corpus grows, and so does the chance that two n-grams are mixed up.
KEY_BITS = 48
#: Beyond this many counting partitions (2 to this power) they grow instead: what is left of a hash's 64 bits.
MOST_POWER = 64 - KEY_BITS
#: Rows with totals of the whole partition carry this in place of a block.
SUMMARY = -1

#: From the columns of a block to its distinct n-grams (sorted hashes) and their counts.
Grams = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def pack_block(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_block(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(content).read_next_batch()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, raw, _ in slices(batch.column("text"), BLOCK_BYTES):
            # Copied, so that the block doesn't keep the buffers of the whole batch.
            part = pa.RecordBatch.from_arrays([c.take(pa.array(range(first, last))) for c in batch.columns], batch.schema.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 66]), pa.array([len(raw)], pa.int64()), pa.array([pack_block(part)], pa.binary())],
                ["block", "bytes", "content"])


def _cut(keys: np.ndarray, power: int) -> np.ndarray:
    return keys >> np.uint64(64 - KEY_BITS - power)


def distinct(keys: np.ndarray, power: int) -> np.ndarray:
    """Hashes as they are told apart when there are 2**power partitions."""
    return _cut(keys, power)


def partition_power(size: int) -> int:
    """Counting partitions for `size` bytes of text, as a power of two."""
    return min(MOST_POWER, int(np.ceil(np.log2(max(1, size / PART_BYTES)))))


def _send(grams: Callable, power: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, counts = grams(unpack_block(content.as_py()), power)
                edges = np.searchsorted(keys, np.arange((1 << power) + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
                packed = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8]
                spans = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
                counts = counts.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(1 << power), pa.int32()), pa.array([block] * (1 << power), pa.int64()),
                     pa.array([packed[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["part", "block", "keys", "counts"])
    return returns_memory(send)


def _total(table: pa.Table) -> pa.Table:
    """Sum the counts of equal n-grams; answer each block in the order of its question."""
    packed = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BITS // 8)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :KEY_BITS // 8] = packed
    found, at = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4")
    totals = np.bincount(at, counts, len(found))
    answer = totals.astype("<u8")[at]
    low, high = answer.astype("<u4"), (answer >> np.uint64(32)).astype("<u4")
    ends = np.cumsum([len(k) // (KEY_BITS // 8) for k in table["keys"].to_pylist()]).tolist()
    spans = list(zip([0, *ends], ends))
    answers = [low[a:b].tobytes() for a, b in spans]
    above = [high[a:b].tobytes() if high[a:b].any() else b"" for a, b in spans]
    # An even hash is a single word: the sum and number of those seen go into the summary.
    single = (found & np.uint64(1)) == 0
    summary = np.array([totals[single].sum(), (totals[single] > 0).sum()], "<i8").tobytes()
    part = table["part"][0].as_py() if len(table) else 0
    return pa.table({"block": pa.array([*table["block"].to_pylist(), SUMMARY], pa.int64()),
                     "part": pa.array([part] * (len(answers) + 1), pa.int32()),
                     "totals": pa.array([*answers, summary], pa.binary()), "above": pa.array([*above, b""], pa.binary())})


def joined_totals(low: list[bytes], above: list[bytes]) -> np.ndarray:
    """Totals from their lower halves and, where a part has any, their upper ones: few n-grams need those."""
    totals = np.frombuffer(b"".join(low), "<u4")
    if not any(above):
        return totals
    upper = np.frombuffer(b"".join(u or bytes(len(part)) for part, u in zip(low, above)), "<u4")
    return totals + (upper.astype(np.uint64) << np.uint64(32))


class CountedBlocks:
    """Texts in blocks, each with the corpus-wide totals of its n-grams.

    `columns` must have a non-null column `text`; `grams(block, power)` returns
    the sorted distinct hashes of a block, cut by `distinct`, and their counts.
    Both tables are stored bucketed by block, so reading them together again
    and again shuffles nothing.
    """

    def __init__(self, spark: SparkSession, columns: DataFrame, grams: Callable, name: str):
        run, self.spark = new_run_dir(spark, name), spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.blocks = self._store(columns.mapInArrow(returns_memory(_blocks), "block long, bytes long, content binary"), f"{run}/blocks")
        size = spark.table(self.blocks).agg(F.sum("bytes")).first()[0] or 0
        self.power = partition_power(size)
        answers = (spark.table(self.blocks).select("block", "content")
                   .mapInArrow(_send(grams, self.power), "part int, block long, keys binary, counts binary")
                   .groupBy("part").applyInArrow(_total, "block long, part int, totals binary, above binary"))
        answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals", "above"))).alias("totals"))
        self.totals = self._store(answers.select("block", "totals.totals", "totals.above"), f"{run}/totals")

    def _store(self, rows: DataFrame, path: str) -> str:
        table = f"blocks_{uuid.uuid4().hex[:12]}"
        (rows.repartition(self.buckets, "block").write.bucketBy(self.buckets, "block").sortBy("block")
         .option("path", path).option("compression", "lz4").saveAsTable(table))
        return table

    def summary(self) -> tuple[int, int]:
        """Occurrences and number of distinct single words counted."""
        row = self.spark.table(self.totals).where(F.col("block") == SUMMARY).first()
        return tuple(sum(np.frombuffer(b, "<i8") for b in row["totals"]).tolist()) if row else (0, 0)

    def map(self, work: Callable[..., pa.RecordBatch], schema: str, keep_block: bool = False,
            wanted: DataFrame | None = None) -> DataFrame:
        """Apply `work` to every block and the totals of its n-grams.

        With `wanted` (block, and an array `wanted`), only to the blocks it
        names, and with that array as a further argument. `keep_block` adds
        the block of each row to the result.
        """
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, content, totals, above, *more in zip(*batch.columns):
                    out = work(unpack_block(content.as_py()), joined_totals(totals.as_py(), above.as_py()), *(m.values for m in more))
                    if keep_block:
                        out = out.append_column("block", pa.array([block.as_py()] * len(out), pa.int64()))
                    yield out
        both = self.spark.table(self.blocks).join(self.spark.table(self.totals).hint("merge"), "block")
        columns = ["block", "content", "totals", "above"]
        if wanted is not None:
            both, columns = both.join(wanted.hint("merge"), "block"), [*columns, "wanted"]
        return both.select(*columns).mapInArrow(returns_memory(each), schema + ", block long" * keep_block)
