"""Reduce a changelog of upserts and deletes to tables and histories.

A change replaces the whole value of its key; a NULL value deletes the key;
'' is an empty but present value; a NULL key is skipped. Changes of one key
are ordered by (seq, log_partition, log_offset). Keys compare exactly.

The reductions are aggregates with map-side partial steps (`max` of an
ordered struct), so a key with millions of changes is folded before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changejoin.operators.delivery import LOG_ORDER
from changejoin.operators.sequence import key_neighbours


def keyed(changes: DataFrame) -> DataFrame:
    """Changes that can touch a table: those with a non-null key."""
    return changes.where(F.col("key").isNotNull())


def classify(changes: DataFrame) -> DataFrame:
    """Label each keyed change 'upsert' or 'delete' (a NULL value)."""
    return keyed(changes).withColumn(
        "op", F.when(F.col("value").isNull(), F.lit("delete")).otherwise(F.lit("upsert")))


def _last(cols: list[str], order=LOG_ORDER) -> Column:
    return F.max(F.struct(*order, *[c for c in cols if c not in order]))


def latest_per_key(changes: DataFrame, order=LOG_ORDER, payload=("value",)) -> DataFrame:
    """The last change per key, tombstones kept: key, *payload, *order."""
    last = _last(list(payload), order).alias("_last")
    return (keyed(changes).groupBy("key").agg(last)
            .select("key", *[F.col(f"_last.{c}").alias(c) for c in payload],
                    *[F.col(f"_last.{c}").alias(c) for c in order]))


def live_table(changes: DataFrame) -> DataFrame:
    """The lookup table: key, profile and seq of each key whose last change
    is an upsert."""
    return (latest_per_key(changes).where(F.col("value").isNotNull())
            .select("key", F.col("value").alias("profile"), "seq"))


def table_as_of(changes: DataFrame, seq: int) -> DataFrame:
    """The lookup table as it stood once every change with seq <= `seq` applied."""
    return live_table(changes.where(F.col("seq") <= F.lit(seq)))


def compact(changes: DataFrame, horizon: int) -> DataFrame:
    """Last record per key, dropping it when it is a tombstone older than
    `horizon` (seq < horizon). Reading the result as a changelog gives the
    same table as the whole log."""
    cols = changes.columns
    last = _last(cols).alias("_last")
    kept = (keyed(changes).groupBy("key").agg(last)
            .select(*[F.col(f"_last.{c}").alias(c) for c in cols if c != "key"], "key"))
    return (kept.where(F.col("value").isNotNull() | (F.col("seq") >= F.lit(horizon)))
            .select(*cols))


def merge_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of changes to a stored table (key, profile, seq).

    Per key the last change of the batch wins: a tombstone removes the key
    (a no-op when absent), an upsert inserts or replaces it. Keys the batch
    does not touch keep their row. A full outer join on key, which Spark runs
    as one co-partitioned pass over table and batch.
    """
    last = latest_per_key(batch).select(
        "key", F.col("value").alias("_new"), F.col("seq").alias("_new_seq"),
        F.lit(True).alias("_touched"))
    merged = table.join(last, "key", "full_outer")
    touched = F.col("_touched").isNotNull()
    return (merged.where(~touched | F.col("_new").isNotNull())
            .select("key",
                    F.when(touched, F.col("_new")).otherwise(F.col("profile")).alias("profile"),
                    F.when(touched, F.col("_new_seq")).otherwise(F.col("seq")).alias("seq")))


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or whose profile text changed between two tables."""
    j = (old.select("key", F.col("profile").alias("old_profile"))
         .join(new.select("key", F.col("profile").alias("new_profile")), "key", "full_outer"))
    change = (F.when(F.col("old_profile").isNull(), F.lit("added"))
              .when(F.col("new_profile").isNull(), F.lit("removed"))
              .when(F.col("old_profile") != F.col("new_profile"), F.lit("changed")))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("key", "change", "old_profile", "new_profile"))


def version_history(changes: DataFrame, **kw) -> DataFrame:
    """Every change as a numbered version of its key with the seq it ends at.

    Columns: rec_id, key, seq, value, op, version (1, 2, ... per key) and
    valid_to_seq (the next change's seq, NULL for the last).
    """
    seqd = key_neighbours(keyed(changes), key=F.col("key"), time=F.col("seq"),
                          tiebreak=[F.col("log_partition"), F.col("log_offset")], **kw)
    return seqd.select(
        "rec_id", "key", "seq", "value",
        F.when(F.col("value").isNull(), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        F.col("position").cast("int").alias("version"),
        F.col("next.seq").alias("valid_to_seq"))


def tombstone_audit(changes: DataFrame, **kw) -> DataFrame:
    """Per key with at least one delete: upserts, deletes, restores (upserts
    right after a delete), first and last seq and final state."""
    seqd = key_neighbours(keyed(changes), key=F.col("key"), time=F.col("seq"),
                          tiebreak=[F.col("log_partition"), F.col("log_offset")], **kw)
    is_del = F.col("value").isNull()
    restore = ~is_del & F.col("prev").isNotNull() & F.col("prev.value").isNull()
    agg = seqd.groupBy("key").agg(
        F.count(F.when(~is_del, 1)).alias("upserts"),
        F.count(F.when(is_del, 1)).alias("deletes"),
        F.count(F.when(restore, 1)).alias("restores"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max(F.struct("seq", "log_partition", "log_offset", is_del.alias("d"))).alias("_last"))
    return (agg.where(F.col("deletes") > 0)
            .select("key", "upserts", "deletes", "restores", "first_seq", "last_seq",
                    F.when(F.col("_last.d"), F.lit("deleted")).otherwise(F.lit("live")).alias("state")))


def deleted_keys(changes: DataFrame) -> DataFrame:
    """Keys whose last change is a delete, with the profile it removed.

    Two partial aggregates in one pass: the last change and the last upsert.
    The last upsert is necessarily earlier than a final tombstone.
    """
    order = F.struct("seq", "log_partition", "log_offset", "value")
    agg = keyed(changes).groupBy("key").agg(
        F.max(order).alias("_last"),
        F.max(F.when(F.col("value").isNotNull(), order)).alias("_up"))
    return (agg.where(F.col("_last.value").isNull())
            .select("key", F.col("_last.seq").alias("deleted_seq"),
                    F.col("_up.value").alias("last_profile"),
                    F.col("_up.seq").alias("last_profile_seq")))
