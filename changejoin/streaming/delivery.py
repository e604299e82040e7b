"""Exactly-once delivery of producer records on a stream.

A streaming aggregate keyed by record id remembers when an id was first and
last seen; an id whose two times are equal came first in this very batch. The
rows themselves pass by the aggregate, so the state store holds ids and times
only, however long the texts are. Of the copies that arrive in one batch the
first in (seq, log_partition, log_offset) is delivered; copies arriving in
later batches are recognised and dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changejoin.operators.delivery import LOG_ORDER


def delivery_updates(stream: DataFrame, id_cols: tuple[str, ...] = ("rec_id",),
                     order: tuple[str, ...] = LOG_ORDER, retention: str | None = None,
                     time_col: str = "ts") -> DataFrame:
    """The rows of a stream together with the state of their ids; run it in
    update output mode and pass each batch to `new_deliveries`.

    By default every id stays in the state store for good, which makes the
    delivery exact however late a copy arrives. With `retention` (a delay
    such as "7 days") the ids are kept with their create time, which copies
    and retries share, and those older than the retention are forgotten. A
    record that comes later still is delivered, as nothing tells whether it is a copy.
    """
    rest = [c for c in stream.columns if c not in id_cols and c not in order]
    row = F.struct(*order, *rest)
    ids, timed = list(id_cols), stream
    if retention:
        timed, ids = stream.withWatermark(time_col, retention), [*ids, *({time_col} - set(ids))]
    seen = (timed.withColumn("_now", F.current_timestamp()).groupBy(*ids)
            .agg((F.min("_now") == F.max("_now")).alias("_new")).select(*id_cols, "_new"))
    row_type = stream.select(row.alias("_row")).schema["_row"].dataType
    return (stream.select(*id_cols, F.lit(None).cast("boolean").alias("_new"), row.alias("_row"))
            .unionByName(seen.withColumn("_row", F.lit(None).cast(row_type))))


def new_deliveries(batch: DataFrame, columns: list[str]) -> DataFrame:
    """Within a micro-batch of `delivery_updates`: the records delivered now."""
    held = set(batch.schema["_row"].dataType.fieldNames())
    ids = [c for c in batch.columns if not c.startswith("_")]
    found = batch.groupBy(*ids).agg(F.min("_row").alias("_row"), F.max("_new").alias("_new"))
    return (found.where(F.coalesce("_new", F.lit(True)) & F.col("_row").isNotNull())
            .select(*[F.col(f"_row.{c}").alias(c) if c in held else F.col(c) for c in columns]))
