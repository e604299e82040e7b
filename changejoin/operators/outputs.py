"""Upkeep of stored enrichment outputs: refresh, audit, erasure, and gaps in logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changejoin.functions.text import left_text
from changejoin.operators import changelog as cl
from changejoin.operators.delivery import first_delivery
from changejoin.operators.enrich import enrich


def changed_profiles(changes: DataFrame, after: int) -> DataFrame:
    """Keys whose profile differs between the table as of seq `after` and now.

    Columns key and profile (the one now, NULL if the key isn't live). One
    aggregate keeps both states of each key; a profile that was deleted and restored, or
    written again unchanged, doesn't count.
    """
    order = F.struct("seq", "log_partition", "log_offset", "value")
    states = cl.keyed(changes).groupBy("key").agg(
        F.max(F.when(F.col("seq") <= after, order)).alias("old"), F.max(order).alias("new"))
    return (states.where(~F.col("old.value").eqNullSafe(F.col("new.value")))
            .select("key", F.col("new.value").alias("profile")))


def output_changes(stored: DataFrame, purchases: DataFrame, changes: DataFrame, after: int) -> DataFrame:
    """What has to change in a left output that is complete up to seq `after`.

    `stored` (rec_id, key, purchase) lists the purchases in it, `purchases` the
    delivered ones since, `changes` the whole delivered changelog. Returns
    rec_id, action ('insert' for new purchases, 'update' for stored ones whose
    buyer's profile changed), key, purchase and value. Stored purchases of
    other buyers are read but not joined further or returned.
    """
    touched = changed_profiles(changes, after)
    updates = (enrich(stored, touched, "key", "inner", cols={"profile": "profile"})
               .select("rec_id", F.lit("update").alias("action"), "key", "purchase",
                       left_text("purchase", "profile").alias("value")))
    inserts = (enrich(purchases.withColumnRenamed("value", "purchase"), cl.live_table(changes), "key", "left")
               .select("rec_id", F.lit("insert").alias("action"), "key", "purchase",
                       left_text("purchase", "profile").alias("value")))
    return inserts.unionByName(updates)


def audit_output(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Faults of a stored output against the rows it should hold.

    `stored` has one row per record (sink, rec_id, key, value), `expected` at
    most one per (sink, rec_id). Both go through one aggregate: all stored
    records agree with the expected one if the smallest and the largest of
    them do. Only pairs with a fault are returned.
    """
    def side(df: DataFrame, is_stored: bool) -> DataFrame:
        row = F.struct("key", "value")
        none = F.lit(None).cast("struct<key: string, value: string>")
        return df.select("sink", "rec_id", (row if is_stored else none).alias("had"), (none if is_stored else row).alias("due"))

    both = side(stored, True).unionByName(side(expected, False)).groupBy("sink", "rec_id").agg(
        F.count("had").alias("stored"), F.min("had").alias("least"), F.max("had").alias("most"), F.max("due").alias("due"))
    is_due, is_stored = F.col("due").isNotNull(), F.col("stored") > 0
    agrees = F.col("least").eqNullSafe(F.col("due")) & F.col("most").eqNullSafe(F.col("due"))
    faults = both.select(
        "sink", "rec_id", "stored", (F.col("stored") > 1).alias("repeated"), (is_due & ~is_stored).alias("missing"),
        (is_stored & ~is_due).alias("unexpected"), (is_due & is_stored & ~agrees).alias("differs"),
        F.col("due.value").alias("expected_value"))
    return faults.where("repeated OR missing OR unexpected OR differs")


def erase_profiles(stored: DataFrame, purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored output records without any profile of a user whose last change is a delete.

    Left records of such a user become misses that still name the purchase, or
    go if their purchase is unknown. Inner records show the user that the
    purchase text names, if any change has that key, else the buyer; they go
    if that user is erased. All other records stay as they are. Purchase texts
    are looked up for records in question only.
    """
    users = cl.latest_per_key(changes).select("key", F.col("value").isNull().alias("erased"))
    own = (enrich(stored, users.where("erased"), "key", "left", cols={"erased": "erased"})
           .withColumn("erased", F.coalesce("erased", F.lit(False))))
    is_left = F.col("sink") == "left"
    asked = ~is_left | F.col("erased")
    texts = first_delivery(purchases.join(own.where(asked).select("rec_id").distinct(), "rec_id", "left_semi")).select(
        "rec_id", F.col("value").alias("purchase"))
    open_records = enrich(own.where(asked).join(texts, "rec_id", "left"), users, "purchase", "left", cols={"erased": "named_erased"})
    kept = open_records.where((is_left & F.col("purchase").isNotNull())
                              | (~is_left & ~F.coalesce("named_erased", "erased")))
    missed = left_text("purchase", F.lit(None).cast("string"))
    return (own.where(~asked).select(stored.columns)
            .unionByName(kept.withColumn("value", F.when(is_left, missed).otherwise(F.col("value"))).select(stored.columns)))


def erase_from_changelog(changes: DataFrame) -> DataFrame:
    """The changelog without the profiles of users whose last change is a delete.

    Their deletes stay, so that it gives the same live table; changes without
    a key stay as well.
    """
    erased = cl.latest_per_key(changes).where(F.col("value").isNull()).select("key")
    profiles = F.col("value").isNotNull() & F.col("key").isNotNull()
    return (changes.where(~profiles).unionByName(
        changes.where(profiles).join(erased, "key", "left_anti").select(changes.columns)))


def offset_gaps(positions: DataFrame) -> DataFrame:
    """Completeness of logs, from (log, log_partition, log_offset) of all their rows.

    Every offset also announces the one after it; an announced offset without
    rows is where a gap starts, or the end of the log. Rows are grouped by offset, so a
    partition is never in one task, and a gap costs the same however long it is.
    """
    both = F.array(*(F.struct((F.col("log_offset") + i).alias("log_offset"), F.lit(1 - i).alias("copies")) for i in (0, 1)))
    offsets = (positions.select("log", "log_partition", F.inline(both))
               .groupBy("log", "log_partition", "log_offset").agg(F.sum("copies").alias("copies")))
    held = F.col("copies") > 0
    found = offsets.groupBy("log", "log_partition").agg(
        F.min(F.when(held, F.col("log_offset"))).alias("first_offset"), F.max(F.when(held, F.col("log_offset"))).alias("last_offset"),
        F.count(F.when(held, 1)).alias("records"), F.sum("copies").alias("rows"),
        F.min(F.when(~held, F.col("log_offset"))).alias("gap"))
    return found.select(
        "log", "log_partition", "first_offset", "last_offset", "records", (F.col("rows") - F.col("records")).alias("copies"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        F.when(F.col("gap") < F.col("last_offset"), F.col("gap")).alias("first_missing"))
