"""Starting streaming queries, and where their batches are stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", available_now: bool = True,
                      name: str | None = None) -> StreamingQuery:
    """Run `fn(batch, batch_id)` on every micro-batch.

    With `available_now` the query consumes what is there and stops; then it
    is awaited and any failure re-raised. Otherwise the running query is
    returned.
    """
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(fn))
    if name:
        w = w.queryName(name)
    return _start(w, available_now)


def run_to_files(stream: DataFrame, path: str, checkpoint: str,
                 partition_by: list[str] | None = None, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return _start(w, available_now)


def _start(w, available_now: bool) -> StreamingQuery:
    if not available_now:
        return w.start()
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def batch_path(base: str, batch_id: int) -> str:
    """Folder of one micro-batch's output."""
    return f"{base}/b={batch_id:012d}"
