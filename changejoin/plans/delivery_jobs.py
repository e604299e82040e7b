"""Jobs that clean and slice event logs before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.operators.delivery import drop_unjoinable as drop_unjoinable_rows
from changejoin.operators.delivery import first_delivery, offset_slice, with_lookup_key
from changejoin.sources import logs


def drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase record: its first copy by (seq, partition, offset).
    Equal payloads with different record ids are different purchases."""
    return first_delivery(logs.read_purchases(spark, data_dir))


DROP_REDELIVERED_SQL = """
SELECT * FROM purchase_events
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY seq, log_partition, log_offset) = 1"""


def replay_offset_range(spark: SparkSession, data_dir: str, start: int | None = None,
                        end: int | None = None) -> DataFrame:
    """Re-read purchases with start <= log_offset < end in every log partition.

    Without bounds, replays the second quarter of the offset range
    [max/4, max/2), taken from the data.
    """
    p = logs.read_purchases(spark, data_dir)
    if start is None or end is None:
        hi = p.agg(F.max("log_offset")).first()[0] or 0
        start, end = hi // 4, hi // 2
    return offset_slice(p, start, end)


REPLAY_OFFSET_RANGE_SQL = """
SELECT * FROM purchase_events
WHERE log_offset >= (SELECT max(log_offset) // 4 FROM purchase_events)
  AND log_offset < (SELECT max(log_offset) // 2 FROM purchase_events)"""


def select_lookup_key(spark: SparkSession, data_dir: str, by: str = "value") -> DataFrame:
    """Every order event with the table key it looks up (by default its value,
    the user it names), its own key unchanged."""
    return with_lookup_key(logs.read_order_refs(spark, data_dir), by).select(
        "rec_id", "log_partition", "log_offset", "key", "value", "lookup_key")


SELECT_LOOKUP_KEY_SQL = """
SELECT rec_id, log_partition, log_offset, key, value, value AS lookup_key FROM order_refs"""


def drop_unjoinable(spark: SparkSession, data_dir: str, by: str = "key") -> DataFrame:
    """Purchases that a join can use: a value and a lookup key (by default the key)."""
    return drop_unjoinable_rows(logs.read_purchases(spark, data_dir), by)


DROP_UNJOINABLE_SQL = """
SELECT * FROM purchase_events WHERE value IS NOT NULL AND key IS NOT NULL"""
