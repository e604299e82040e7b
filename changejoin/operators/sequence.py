"""Per-key ordered scans that never send all rows of one key to one task.

Spark's window functions put every row of a partition key in one task, so a
key holding a third of the data would run on a single core. These operators
split such a heavy key into ranges of its ordering column ("buckets") and run
the windows per (key, bucket); what a bucket needs from the buckets before and
after it (the last change, the row count, the neighbouring rows) comes from a
small per-(key, bucket) summary that has at most one row per bucket a heavy key
occupies. The result is exact: the summary carries the state across bucket
borders. All other keys stay whole and have no summary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Aim for about this many rows per (key, bucket) for the hottest key.
DEFAULT_ROWS_PER_BUCKET = 200_000
# So many heavy keys are sent to all tasks; if there are more, every key is cut.
MOST_HEAVY_KEYS = 10_000


def as_long(c: Column, kind: str) -> Column:
    """An ordering column as BIGINT (timestamps as microseconds)."""
    return F.unix_micros(c) if kind == "timestamp" else c.cast("bigint")


def bucket_plan(df: DataFrame, t: str = "_t",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                refine: int = 3) -> tuple[int, int]:
    """(width, number of buckets) for the BIGINT column `t`; see `bucket_width`.

    The first width spreads the rows evenly over the range of `t`. Rows are
    rarely spread evenly (a burst of one busy key), so when more than one
    bucket is needed the width is narrowed up to `refine` times by how much
    the densest bucket exceeds `rows_per_bucket`: one small aggregate (one
    row per bucket) each time.
    """
    r = df.agg(F.min(t).alias("lo"), F.max(t).alias("hi"), F.count(t).alias("n")).first()
    if not r or not r["n"]:
        return 1, 1
    buckets = max(1, math.ceil(r["n"] / rows_per_bucket))
    width = max(1, math.ceil((r["hi"] - r["lo"] + 1) / buckets))
    if buckets == 1:
        return width, 1
    for _ in range(refine):
        densest = (with_bucket(df.select(t), width, t).groupBy("_b").count()
                   .agg(F.max("count")).first()[0])
        if densest <= 2 * rows_per_bucket or width == 1:
            break
        width = max(1, width * rows_per_bucket // densest)
    return width, buckets


def bucket_width(df: DataFrame, t: str = "_t",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Width of a bucket of the BIGINT column `t`, from its range and count.

    One small aggregate job: the number of buckets is the row count divided by
    `rows_per_bucket`, so even a key holding every row is split into pieces of
    about that size. Pass a DataFrame that is cheap to scan (a one-column
    read of the stored tables) rather than the result of a shuffle; the width
    only sizes the pieces and never changes a result.
    """
    return bucket_plan(df, t, rows_per_bucket)[0]


def with_bucket(df: DataFrame, width: int, t: str = "_t", b: str = "_b") -> DataFrame:
    """Bucket number: a non-decreasing function of `t`, equal for equal `t`."""
    return df.withColumn(b, F.expr(f"{t} div {int(width)}"))


def heavy_keys(df: DataFrame, key: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame | None:
    """Keys with more than `rows_per_bucket` rows, as a table `_k`, to be cut into buckets.

    None if there are more than `MOST_HEAVY_KEYS`. Like `bucket_plan` it is best
    given a cheap scan: it decides how the work is cut, never the result.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).count()
    found = counts.where(F.col("count") > rows_per_bucket).select("_k").limit(MOST_HEAVY_KEYS + 1)
    rows = found.collect()
    return None if len(rows) > MOST_HEAVY_KEYS else df.sparkSession.createDataFrame(rows, found.schema)


def _cut(rows: DataFrame, width: int, heavy: DataFrame | None) -> DataFrame:
    """Add the bucket `_b` of each row: NULL for keys that stay whole."""
    rows = with_bucket(rows, width)
    if heavy is None:
        return rows
    marked = rows.join(F.broadcast(heavy.withColumn("_heavy", F.lit(True))), "_k", "left")
    return marked.withColumn("_b", F.when(F.col("_heavy"), F.col("_b"))).drop("_heavy")


def asof_version(events: DataFrame, changes: DataFrame, *, event_key: Column,
                 change_key: Column, event_time: Column, change_time: Column,
                 tiebreak: list[Column], payload: dict[str, Column],
                 time_kind: str = "long", width: int | None = None,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 keyed: bool = False, buckets: int | None = None,
                 heavy: DataFrame | None = None) -> DataFrame:
    """Attach to each event the last change of its key at or before its time.

    Changes are ordered by (time, *tiebreak); a change at the same time as an
    event counts as earlier. The result has the event columns plus `version`,
    a struct of `payload` (with `_t`), NULL when the key had no change yet.
    A tombstone is a version too: its payload fields are NULL but the struct
    is not, so a delete is never skipped in favour of an older profile.
    Events with a NULL lookup key get no version; `keyed=True` says there are
    none, which spares a second pass over the events. When everything fits in
    one bucket (`buckets` = 1, small inputs and most micro-batches) there is
    nothing to carry and the summary is skipped. `heavy` lists the keys to cut
    (see `heavy_keys`); by default all are.
    """
    ev_cols = events.columns
    ev = events.select(event_key.alias("_k"), as_long(event_time, time_kind).alias("_t"),
                       F.struct(*ev_cols).alias("_ev"))
    ver = F.struct(F.col("_t"), *[F.col(f"_o{i}") for i in range(len(tiebreak))],
                   *[F.col(f"_p_{n}").alias(n) for n in payload])
    ch = (changes.select(change_key.alias("_k"), as_long(change_time, time_kind).alias("_t"),
                         *[c.alias(f"_o{i}") for i, c in enumerate(tiebreak)],
                         *[c.alias(f"_p_{n}") for n, c in payload.items()])
          .where(F.col("_k").isNotNull())
          .select("_k", "_t", *[f"_o{i}" for i in range(len(tiebreak))], ver.alias("_ver")))
    ver_type = ch.schema["_ver"].dataType
    ev_type = ev.schema["_ev"].dataType
    ev = ev.where(F.col("_k").isNotNull())
    rows = (ch.select("_k", "_t", F.lit(0).alias("_side"),
                      *[f"_o{i}" for i in range(len(tiebreak))], "_ver",
                      F.lit(None).cast(ev_type).alias("_ev"))
            .unionByName(ev.select("_k", "_t", F.lit(1).alias("_side"),
                                   *[F.lit(None).cast(ch.schema[f"_o{i}"].dataType).alias(f"_o{i}")
                                     for i in range(len(tiebreak))],
                                   F.lit(None).cast(ver_type).alias("_ver"), "_ev")))
    if width is None:
        width, buckets = bucket_plan(rows, "_t", rows_per_bucket)
    in_bucket = (Window.partitionBy("_k", "_b")
                 .orderBy("_t", "_side", *[f"_o{i}" for i in range(len(tiebreak))])
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if buckets == 1:
        rows = rows.withColumn("_b", F.lit(0).cast("bigint")).withColumn(
            "_carry", F.lit(None).cast(ver_type))
    else:
        rows = _cut(rows, width, heavy)
        # Last change of every (key, bucket); then, per key over its buckets
        # only, the last change before each bucket.
        summary = rows.where(F.col("_b").isNotNull()).groupBy("_k", "_b").agg(F.max("_ver").alias("_last"))
        per_key = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select("_k", "_b",
                               F.last("_last", ignorenulls=True).over(per_key).alias("_carry"))
        rows = rows.join(carry, ["_k", "_b"], "left")
    filled = (rows.withColumn("version", F.coalesce(F.last("_ver", ignorenulls=True).over(in_bucket),
                                                    F.col("_carry")))
              .where(F.col("_side") == 1))
    matched = filled.select(*[F.col(f"_ev.{c}").alias(c) for c in ev_cols], "version")
    if keyed:
        return matched
    unkeyed = (events.where(event_key.isNull())
               .select(*ev_cols, F.lit(None).cast(ver_type).alias("version")))
    return matched.unionByName(unkeyed)


def key_neighbours(df: DataFrame, *, key: Column, time: Column, tiebreak: list[Column],
                   time_kind: str = "long", width: int | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   buckets: int | None = None, heavy: DataFrame | None = None) -> DataFrame:
    """Add, per key in (time, *tiebreak) order, each row's position and neighbours.

    New columns: `position` (1 for the key's first row), `prev` and `next`
    (structs of the neighbouring rows' columns, NULL at either end). Rows
    with a NULL key are dropped. `heavy` lists the keys to cut; by default all are.
    """
    cols = df.columns
    order = ["_t", *[f"_o{i}" for i in range(len(tiebreak))]]
    rows = (df.select(key.alias("_k"), as_long(time, time_kind).alias("_t"),
                      *[c.alias(f"_o{i}") for i, c in enumerate(tiebreak)],
                      *[F.col(c) for c in cols])
            .where(F.col("_k").isNotNull()))
    rows = rows.withColumn("_row", F.struct(*order, *cols))
    if width is None:
        width, buckets = bucket_plan(rows, "_t", rows_per_bucket)
    if buckets == 1:
        row_type = rows.schema["_row"].dataType
        rows = rows.select("*", F.lit(0).cast("bigint").alias("_b"),
                           F.lit(0).cast("bigint").alias("_before"),
                           F.lit(None).cast(row_type).alias("_prev_last"),
                           F.lit(None).cast(row_type).alias("_next_first"))
    else:
        rows = _cut(rows, width, heavy)
        summary = rows.where(F.col("_b").isNotNull()).groupBy("_k", "_b").agg(
            F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), F.max("_row").alias("_last"))
        per_key = Window.partitionBy("_k").orderBy("_b")
        carry = summary.select(
            "_k", "_b",
            F.sum("_n").over(per_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.lag("_last").over(per_key).alias("_prev_last"),
            F.lead("_first").over(per_key).alias("_next_first"))
        rows = rows.join(carry, ["_k", "_b"], "left")
    in_bucket = Window.partitionBy("_k", "_b").orderBy(*order)
    out = (rows
           .withColumn("position", F.coalesce("_before", F.lit(0)) + F.row_number().over(in_bucket))
           .withColumn("prev", F.coalesce(F.lag("_row").over(in_bucket), F.col("_prev_last")))
           .withColumn("next", F.coalesce(F.lead("_row").over(in_bucket), F.col("_next_first"))))
    def strip(c: str) -> Column:
        return F.struct(*[F.col(f"{c}.{n}").alias(n) for n in cols])

    return out.select(*cols, "position",
                      F.when(F.col("prev").isNotNull(), strip("prev")).alias("prev"),
                      F.when(F.col("next").isNotNull(), strip("next")).alias("next"))


def key_progress(df: DataFrame, *, key: Column, time: Column, tiebreak: list[Column], state: Column,
                 name: str = "state", width: int | None = None,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 buckets: int | None = None, heavy: DataFrame | None = None) -> DataFrame:
    """Add, per key in (time, *tiebreak) order, each row's position and the state it leaves.

    New columns: `position` (1 for the key's first row) and `name`, the last
    non-null `state` of the key's rows up to and including this one. Rows with
    a NULL key are dropped. `heavy` lists the keys to cut; by default all are.
    """
    cols, order = df.columns, ["_t", *[f"_o{i}" for i in range(len(tiebreak))]]
    rows = (df.select(*cols, key.alias("_k"), as_long(time, "long").alias("_t"),
                      *[c.alias(f"_o{i}") for i, c in enumerate(tiebreak)], state.alias("_s"))
            .where(F.col("_k").isNotNull()))
    if width is None:
        width, buckets = bucket_plan(rows, "_t", rows_per_bucket)
    if buckets == 1:
        rows = rows.select("*", F.lit(0).cast("bigint").alias("_b"), F.lit(0).cast("bigint").alias("_before"),
                           F.lit(None).cast(rows.schema["_s"].dataType).alias("_carry"))
    else:
        rows = _cut(rows, width, heavy)
        summary = rows.where(F.col("_b").isNotNull()).groupBy("_k", "_b").agg(
            F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("_s").isNotNull(), F.struct(*order, "_s"))).alias("_last"))
        earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select("_k", "_b", F.sum("_n").over(earlier).alias("_before"),
                               F.last("_last", ignorenulls=True).over(earlier)["_s"].alias("_carry"))
        rows = rows.join(carry, ["_k", "_b"], "left")
    in_bucket = Window.partitionBy("_k", "_b").orderBy(*order)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(*cols, (F.coalesce("_before", F.lit(0)) + F.row_number().over(in_bucket)).alias("position"),
                       F.coalesce(F.last("_s", ignorenulls=True).over(so_far), F.col("_carry")).alias(name))


def prior_max(df: DataFrame, *, key: Column, order: Column, value: Column, name: str,
              width: int | None = None,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
              buckets: int | None = None, heavy: DataFrame | None = None) -> DataFrame:
    """Add `name`: the largest `value` among earlier rows of the same key.

    Earlier means a smaller `order` (BIGINT, unique within a key). NULL for
    a key's first row. The running maximum is taken per (key, bucket), with
    the maximum of all earlier buckets carried in from a per-bucket summary.
    """
    cols = df.columns
    rows = df.select(*cols, key.alias("_k"), order.cast("bigint").alias("_t"), value.alias("_v"))
    if width is None:
        width, buckets = bucket_plan(rows, "_t", rows_per_bucket)
    if buckets == 1:
        rows = rows.select("*", F.lit(0).cast("bigint").alias("_b"),
                           F.lit(None).cast(rows.schema["_v"].dataType).alias("_carry"))
    else:
        rows = _cut(rows, width, heavy)
        summary = rows.where(F.col("_b").isNotNull()).groupBy("_k", "_b").agg(F.max("_v").alias("_bmax"))
        per_key = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select("_k", "_b", F.max("_bmax").over(per_key).alias("_carry"))
        rows = rows.join(carry, ["_k", "_b"], "left")
    in_bucket = (Window.partitionBy("_k", "_b").orderBy("_t")
                 .rowsBetween(Window.unboundedPreceding, -1))
    return (rows
            .withColumn(name, F.greatest(F.max("_v").over(in_bucket), F.col("_carry")))
            .select(*cols, name))
