"""Enrich events from a lookup table: snapshot joins and as-of joins.

Snapshot: every event sees one table state (the live table). As-of: each
event sees the last change of its lookup key sent at or before it (a change
with the same seq counts as earlier), so later changes never alter it.

The event keeps its own key; the lookup key is any column of it (its key or
its value). Keys compare exactly, with no trimming or case folding. An
event with a NULL lookup key never matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changejoin.operators.sequence import asof_version


def enrich(events: DataFrame, table: DataFrame, lookup: str = "key", how: str = "left",
           table_key: str = "key", cols: dict[str, str] | None = None) -> DataFrame:
    """Join each event to the table row whose key equals the event's `lookup`.

    `table` has one row per key, so each event yields at most one row (left:
    exactly one). The plan is left to the optimizer: adaptive execution
    broadcasts the table when its measured size is under the broadcast
    threshold and otherwise runs a shuffle join whose skewed partitions
    (a hot buyer) it splits. It only splits what comes straight from an
    exchange, and a table that was just reduced by its key would join without
    one; hence the key is written as an expression, which asks for an exchange of its own.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    cols = cols or {"profile": "profile", "seq": "profile_seq"}
    t = table.select(F.concat(F.col(table_key), F.lit("")).alias("_lk"),
                     *[F.col(src).alias(dst) for src, dst in cols.items()])
    return (events.join(t, events[lookup] == t["_lk"], how).drop("_lk"))


def enrich_asof(events: DataFrame, changes: DataFrame, lookup: str = "key", how: str = "left",
                time: str = "seq", tiebreak: tuple[str, ...] = ("log_partition", "log_offset"),
                carry: tuple[str, ...] = (), **kw) -> DataFrame:
    """Attach to each event the change of its lookup key in force at its `time`.

    The version is the change with the largest (time, *tiebreak) among those
    with time <= the event's time. `profile` and `profile_seq` are its value
    and seq when it exists and is not a tombstone; otherwise NULL (left) or
    the event is dropped (inner). Adds `version_exists` and
    `version_deleted` for reports that explain misses, and `profile_<c>` for
    each change column `c` named in `carry`.
    """
    kind = "timestamp" if dict(changes.dtypes).get(time) == "timestamp" else "long"
    kw.setdefault("keyed", how == "inner")
    out = asof_version(
        events, changes, event_key=F.col(lookup), change_key=F.col("key"),
        event_time=F.col(time), change_time=F.col(time),
        tiebreak=[F.col(c) for c in tiebreak],
        payload={"value": F.col("value"), "seq": F.col("seq"), **{c: F.col(c) for c in carry}},
        time_kind=kind, **kw)
    hit = F.col("version").isNotNull() & F.col("version.value").isNotNull()
    out = out.select(*events.columns,
                     F.when(hit, F.col("version.value")).alias("profile"),
                     F.when(hit, F.col("version.seq")).alias("profile_seq"),
                     *[F.when(hit, F.col(f"version.{c}")).alias(f"profile_{c}") for c in carry],
                     F.col("version").isNotNull().alias("version_exists"),
                     (F.col("version").isNotNull() & F.col("version.value").isNull())
                     .alias("version_deleted"))
    if how == "inner":
        out = out.where(F.col("profile_seq").isNotNull())
    elif how != "left":
        raise ValueError("how must be 'inner' or 'left'")
    return out


def enrich_afterwards(events: DataFrame, changes: DataFrame, how: str = "left", **kw) -> DataFrame:
    """Attach to each event the first profile its key got after it, by seq.

    `events` must have a non-null `key`. The ordered scan of `enrich_asof` run
    backwards: seq and place in the log are negated, and only a strictly later change counts.
    """
    upserts = changes.where(F.col("value").isNotNull()).select(
        "key", "value", "seq", (-F.col("seq")).alias("_rev"),
        (-F.col("log_partition")).alias("_rlp"), (-F.col("log_offset")).alias("_rlo"))
    return enrich_asof(events.withColumn("_rev", -(F.col("seq") + 1)), upserts, "key", how, time="_rev",
                       tiebreak=("_rlp", "_rlo"), keyed=True, **kw).drop("_rev", "version_exists", "version_deleted")


def enrich_waiting(purchases: DataFrame, changes: DataFrame, wait: int, through: int | None = None,
                   store: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows, **kw) -> DataFrame:
    """Give each purchase its profile when sent or, lacking one, the first within `wait` after it.

    `outcome` is 'found', 'waited' or 'missed'. If changes are known only up
    to seq `through` (exclusive), it is NULL for purchases that a later change may still decide.

    Only purchases without a profile when sent are looked up a second time. `store(rows, name)`
    can keep what each of the two lookups gives, as the result reads the first one twice.
    """
    sent = store(enrich_asof(purchases, changes, "key", "left", keyed=True, **kw)
                 .select(*purchases.columns, "profile", "profile_seq"), "sent")
    found = sent.where(F.col("profile_seq").isNotNull()).withColumn("outcome", F.lit("found"))
    without = sent.where(F.col("profile_seq").isNull()).select(purchases.columns)
    later = store(enrich_afterwards(without, changes, "left", **kw), "later")
    known = (lambda seq: F.lit(True)) if through is None else (lambda seq: seq < through)
    in_time = (F.col("profile_seq") - F.col("seq") <= wait) & known(F.col("profile_seq"))
    later = later.withColumn("outcome", F.when(in_time, "waited").when(known(F.col("seq") + wait), "missed"))
    waited = [F.when(F.col("outcome") == "waited", F.col(c)).alias(c) for c in ("profile", "profile_seq")]
    return (found.select(*purchases.columns, "outcome", "profile", "profile_seq")
            .unionByName(later.select(*purchases.columns, "outcome", *waited)))


def key_first_changes(changes: DataFrame) -> DataFrame:
    """Per key: seq of its first change and its first non-null profile.

    Columns key, first_seq, first_profile, first_profile_seq; one partial
    aggregate.
    """
    order = F.struct("seq", "log_partition", "log_offset", "value")
    return (changes.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.min("seq").alias("first_seq"),
                 F.min(F.when(F.col("value").isNotNull(), order)).alias("_up"))
            .select("key", "first_seq", F.col("_up.value").alias("first_profile"),
                    F.col("_up.seq").alias("first_profile_seq")))
