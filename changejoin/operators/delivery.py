"""Delivery clean-up: one row per producer record, joinable events, slices.

Producers retry and landing batches get re-written, so every log holds
copies of some records. A copy repeats the record id; the delivered row of a
record is its copy with the smallest (seq, log_partition, log_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changejoin.functions.keys import lookup_key

# Order of records within a log: send order, then broker position.
LOG_ORDER = ("seq", "log_partition", "log_offset")


def first_delivery(df: DataFrame, id_col: str | list[str] = "rec_id",
                   order: tuple[str, ...] = LOG_ORDER) -> DataFrame:
    """Keep, per record id, the copy that comes first in `order`.

    A hash-partitioned aggregate with a map-side partial step, so the copies
    of a record that is repeated many times are combined before the shuffle
    and never gather in one task. `id_col` may name several columns.
    """
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    rest = [c for c in df.columns if c not in ids and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return (df.groupBy(*ids).agg(first)
            .select(*[F.col(c) if c in ids else F.col(f"_first.{c}").alias(c)
                      for c in df.columns]))


def with_lookup_key(df: DataFrame, by: str, name: str = "lookup_key") -> DataFrame:
    """Add the table key an event looks up, leaving the event's key alone."""
    return df.withColumn(name, lookup_key(by))


def drop_unjoinable(df: DataFrame, by: str = "key") -> DataFrame:
    """Drop events that no join can use: a NULL value or a NULL lookup key."""
    return df.where(F.col("value").isNotNull() & lookup_key(by).isNotNull())


def offset_slice(df: DataFrame, start: int, end: int) -> DataFrame:
    """Rows with start <= log_offset < end, in every log partition.

    A plain range predicate on a column, so it reaches the Parquet scan and
    row groups outside the range are skipped.
    """
    return df.where((F.col("log_offset") >= F.lit(start)) & (F.col("log_offset") < F.lit(end)))
