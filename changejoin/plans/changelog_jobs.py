"""Jobs that reduce, audit and maintain the user table from its changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.functions.keys import is_padded
from changejoin.functions.time import utc_day
from changejoin.operators import changelog as cl
from changejoin.operators.sequence import key_neighbours
from changejoin.plans.common import (DELIVERED_SQL, delivered_changes, order_width, seq_point,
                                     seq_point_sql, ts_point)
from changejoin.sources import logs
from changejoin.sources.sinks import write_and_read, write_version


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last change per key, tombstones still present."""
    return cl.latest_per_key(logs.read_changes(spark, data_dir)).select("key", "value", "seq")


LATEST_PER_KEY_SQL = "WITH " + DELIVERED_SQL + "SELECT key, value, seq FROM lastc"


def live_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live lookup table: last change per key, deleted keys removed."""
    return cl.live_table(logs.read_changes(spark, data_dir))


LIVE_USER_TABLE_SQL = "WITH " + DELIVERED_SQL + "SELECT key, profile, seq FROM live"


def table_as_of_seq(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """The live table as it stood after the changes with seq <= `as_of`.

    `as_of` defaults to the middle of the changelog's seq range.
    """
    changes = logs.read_changes(spark, data_dir)
    if as_of is None:
        as_of = seq_point(changes, 1, 2)
    return cl.table_as_of(changes, as_of)


TABLE_AS_OF_SEQ_SQL = f"""
SELECT key, value AS profile, seq FROM profile_changes
WHERE key IS NOT NULL AND seq <= {seq_point_sql(1, 2)}
QUALIFY row_number() OVER (PARTITION BY key
        ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1 AND value IS NOT NULL
"""


TIME_ORDER = ("ts", "seq", "log_partition", "log_offset")


def user_table_at_time(spark: SparkSession, data_dir: str, at_micros: int | None = None
                       ) -> DataFrame:
    """The live table as a reader going by create time saw it at an instant.

    Per key, the delivered change with the latest create time not after the
    instant wins (ties by seq and broker position), and keys whose winner is
    a delete are absent. This is the table the send-time join by create time
    looks a purchase up in, so an audit can ask what any event saw.
    `at_micros` (microseconds since the epoch, UTC) defaults to the middle of
    the changelog's create-time range. Columns: key, profile, seq, ts.
    """
    changes = delivered_changes(spark, data_dir)
    if at_micros is None:
        at_micros = ts_point(changes, 1, 2)
        if at_micros is None:
            at_micros = 0
    upto = changes.where(F.col("ts") <= F.timestamp_micros(F.lit(at_micros)))
    last = cl.latest_per_key(upto, order=TIME_ORDER)
    return (last.where(F.col("value").isNotNull())
            .select("key", F.col("value").alias("profile"), "seq", "ts"))


USER_TABLE_AT_TIME_SQL = "WITH " + DELIVERED_SQL + """,
cut AS (SELECT make_timestamp(min(epoch_us(ts)) + (max(epoch_us(ts)) - min(epoch_us(ts))) // 2)
               AS at FROM dck),
upto AS (SELECT dck.* FROM dck, cut WHERE dck.ts <= cut.at
         QUALIFY row_number() OVER (PARTITION BY key
                 ORDER BY ts DESC, seq DESC, log_partition DESC, log_offset DESC) = 1)
SELECT key, value AS profile, seq, ts FROM upto WHERE value IS NOT NULL"""


def read_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed change labelled 'upsert' or 'delete'."""
    return cl.classify(logs.read_changes(spark, data_dir)).select(
        "rec_id", "seq", "log_partition", "log_offset", "key", "value", "op")


READ_CHANGELOG_SQL = """
SELECT rec_id, seq, log_partition, log_offset, key, value,
       CASE WHEN value IS NULL THEN 'delete' ELSE 'upsert' END AS op
FROM profile_changes WHERE key IS NOT NULL
"""


def profile_version_history(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Each delivered change as a numbered version with the seq it ends at."""
    return cl.version_history(delivered_changes(spark, data_dir),
                              **order_width(spark, data_dir, (logs.CHANGES,), **kw))


PROFILE_VERSION_HISTORY_SQL = "WITH " + DELIVERED_SQL + """
SELECT rec_id, key, seq, value, CASE WHEN value IS NULL THEN 'delete' ELSE 'upsert' END AS op,
       CAST(row_number() OVER w AS INTEGER) AS version, lead(seq) OVER w AS valid_to_seq
FROM dck WINDOW w AS (PARTITION BY key ORDER BY seq, log_partition, log_offset)
"""


def compact_changelog(spark: SparkSession, data_dir: str, horizon: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Keep each key's last record; drop it if a tombstone older than `horizon`.

    The compacted log is written as a new version of the compacted table and
    returned read back. `horizon` defaults to the middle of the seq range.
    """
    changes = logs.read_changes(spark, data_dir)
    if horizon is None:
        horizon = seq_point(changes, 1, 2)
    base = out_dir or new_run_dir(spark, "compacted_changelog")
    return write_version(spark, cl.compact(changes, horizon), base)


COMPACT_CHANGELOG_SQL = f"""
SELECT rec_id, seq, ts, log_partition, log_offset, key, value FROM profile_changes
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key
        ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1
    AND (value IS NOT NULL OR seq >= {seq_point_sql(1, 2)})
"""


def merge_change_batch(spark: SparkSession, data_dir: str, as_of: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Upsert job: a stored table as of `as_of`, merged with the later changes.

    The stored table at `out_dir` first holds the live table of the delivered
    changes with seq <= `as_of`. The changes after it are merged into its next
    version, which becomes the current one for readers once it is complete.
    """
    changes = delivered_changes(spark, data_dir)
    if as_of is None:
        as_of = seq_point(logs.read_changes(spark, data_dir), 1, 2)
    base = out_dir or new_run_dir(spark, "user_table")
    stored = write_version(spark, cl.table_as_of(changes, as_of), base)
    batch = changes.where(F.col("seq") > F.lit(as_of))
    return write_version(spark, cl.merge_batch(stored, batch), base)


MERGE_CHANGE_BATCH_SQL = "WITH " + DELIVERED_SQL + "SELECT key, profile, seq FROM dlive"


def fold_change_batches(spark: SparkSession, data_dir: str, cuts: list[int] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Apply the changelog in successive seq ranges, storing the table after each.

    Step i applies the delivered changes with cut(i-1) < seq <= cut(i) to the
    table stored by step i-1; the last step takes the rest. `cuts` defaults
    to the quartiles of the seq range. Each step reads the previous step's
    stored table, so no step re-runs the ones before it.
    """
    changes = delivered_changes(spark, data_dir)
    if cuts is None:
        raw = logs.read_changes(spark, data_dir)
        r = raw.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        cuts = [] if r["lo"] is None else [r["lo"] + (r["hi"] - r["lo"]) * i // 4 for i in (1, 2, 3)]
    base = out_dir or new_run_dir(spark, "folded_user_table")
    table = spark.createDataFrame([], "key STRING, profile STRING, seq BIGINT")
    bounds = [None, *cuts, None]
    steps = []
    for i in range(1, len(bounds)):
        lo, hi = bounds[i - 1], bounds[i]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(hi))
        table = write_version(spark, cl.merge_batch(table, changes.where(cond)), base)
        steps.append(table.select(F.lit(i).alias("step"), "key", "profile", "seq"))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def _fold_sql() -> str:
    parts = []
    for i, cut in enumerate([seq_point_sql(1, 4), seq_point_sql(2, 4), seq_point_sql(3, 4), None], 1):
        where = "TRUE" if cut is None else f"seq <= {cut}"
        parts.append(f"""SELECT {i} AS step, key, value AS profile, seq FROM dck WHERE {where}
QUALIFY row_number() OVER (PARTITION BY key
        ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1 AND value IS NOT NULL""")
    return "WITH " + DELIVERED_SQL + "\nUNION ALL\n".join(parts)


FOLD_CHANGE_BATCHES_SQL = _fold_sql()


def snapshot_diff(spark: SparkSession, data_dir: str, first: int | None = None,
                  second: int | None = None) -> DataFrame:
    """Users added, removed or changed between the tables at two seq points.

    The points default to one and two thirds of the seq range.
    """
    changes = logs.read_changes(spark, data_dir)
    if first is None:
        first = seq_point(changes, 1, 3)
    if second is None:
        second = seq_point(changes, 2, 3)
    return cl.diff_tables(cl.table_as_of(changes, first), cl.table_as_of(changes, second))


def _snap_sql(cut: str) -> str:
    return f"""(SELECT key, value AS profile FROM profile_changes
WHERE key IS NOT NULL AND seq <= {cut}
QUALIFY row_number() OVER (PARTITION BY key
        ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1 AND value IS NOT NULL)"""


SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(a.key, b.key) AS key,
       CASE WHEN a.key IS NULL THEN 'added' WHEN b.key IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       a.profile AS old_profile, b.profile AS new_profile
FROM {_snap_sql(seq_point_sql(1, 3))} a FULL OUTER JOIN {_snap_sql(seq_point_sql(2, 3))} b
  ON a.key = b.key
WHERE a.key IS NULL OR b.key IS NULL OR a.profile <> b.profile
"""


def tombstone_audit(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Per deleted key: creations, deletes, restores and final state."""
    return cl.tombstone_audit(delivered_changes(spark, data_dir),
                              **order_width(spark, data_dir, (logs.CHANGES,), **kw))


TOMBSTONE_AUDIT_SQL = "WITH " + DELIVERED_SQL + """,
s AS (SELECT key, seq, value,
             lag(value IS NULL) OVER (PARTITION BY key ORDER BY seq, log_partition, log_offset) AS prev_del,
             row_number() OVER (PARTITION BY key
                 ORDER BY seq DESC, log_partition DESC, log_offset DESC) AS rk
      FROM dck)
SELECT key, count(value) AS upserts, count(*) - count(value) AS deletes,
       count(*) FILTER (WHERE value IS NOT NULL AND prev_del) AS restores,
       min(seq) AS first_seq, max(seq) AS last_seq,
       CASE WHEN bool_or(rk = 1 AND value IS NULL) THEN 'deleted' ELSE 'live' END AS state
FROM s GROUP BY key HAVING count(*) - count(value) > 0
"""


def deleted_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose last change is a delete, with the profile it removed."""
    return cl.deleted_keys(logs.read_changes(spark, data_dir))


DELETED_USER_KEYS_SQL = """
WITH k AS (SELECT * FROM profile_changes WHERE key IS NOT NULL),
last AS (SELECT key, value, seq FROM k QUALIFY row_number() OVER (PARTITION BY key
         ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1),
up AS (SELECT key, value, seq FROM k WHERE value IS NOT NULL QUALIFY row_number() OVER
       (PARTITION BY key ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1)
SELECT last.key, last.seq AS deleted_seq, up.value AS last_profile, up.seq AS last_profile_seq
FROM last LEFT JOIN up USING (key) WHERE last.value IS NULL
"""


def validate_changelog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine changes that break the changelog's rules, with the first problem.

    Problems, in order: 'null_key'; 'padded_key' (leading or trailing space,
    tab, CR or LF); 'seq_conflict' (another change of the key at the same seq
    with another value, NULL counting as a value); 'retry' (the record id was
    already sent at a smaller seq). Conflicts and retries are found with
    partial aggregates joined back by key, so no group is gathered in a task.
    """
    ch = logs.read_changes(spark, data_dir)
    at_seq = (ch.where(F.col("key").isNotNull()).groupBy("key", "seq")
              .agg((F.count_distinct("value")
                    + F.max(F.col("value").isNull().cast("int"))).alias("_values")))
    first_seq = ch.groupBy("rec_id").agg(F.min("seq").alias("_first_seq"))
    j = (ch.join(at_seq, ["key", "seq"], "left").join(first_seq, "rec_id", "left"))
    problem = (F.when(F.col("key").isNull(), F.lit("null_key"))
               .when(is_padded("key"), F.lit("padded_key"))
               .when(F.col("_values") > 1, F.lit("seq_conflict"))
               .when(F.col("seq") > F.col("_first_seq"), F.lit("retry")))
    bad = (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
           .select("log_partition", "log_offset", "rec_id", "seq", "key", "problem"))
    return write_and_read(spark, bad, out_dir or new_run_dir(spark, "changelog_quarantine"))


VALIDATE_CHANGELOG_SQL = """
WITH a AS (SELECT key, seq, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END)
                  AS nv FROM profile_changes WHERE key IS NOT NULL GROUP BY key, seq),
r AS (SELECT rec_id, min(seq) AS s0 FROM profile_changes GROUP BY rec_id),
x AS (SELECT c.log_partition, c.log_offset, c.rec_id, c.seq, c.key,
        CASE WHEN c.key IS NULL THEN 'null_key'
             WHEN regexp_matches(c.key, '^[ \\t\\r\\n]|[ \\t\\r\\n]$') THEN 'padded_key'
             WHEN a.nv > 1 THEN 'seq_conflict'
             WHEN c.seq > r.s0 THEN 'retry' END AS problem
      FROM profile_changes c LEFT JOIN a ON a.key = c.key AND a.seq = c.seq
      LEFT JOIN r ON r.rec_id = c.rec_id)
SELECT * FROM x WHERE problem IS NOT NULL
"""


def profile_churn_by_day(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Per UTC day of change time: users created (first change of the key is an
    upsert), updated (upsert after an upsert), deleted (delete of a present
    profile), restored (upsert after a delete) and redundant deletes (delete
    of a key that is already absent), over delivered keyed changes in
    (seq, log_partition, log_offset) order per key."""
    seqd = key_neighbours(delivered_changes(spark, data_dir), key=F.col("key"),
                          time=F.col("seq"), tiebreak=[F.col("log_partition"), F.col("log_offset")],
                          **order_width(spark, data_dir, (logs.CHANGES,), **kw))
    up = F.col("value").isNotNull()
    first = F.col("prev").isNull()
    prev_up = F.col("prev").isNotNull() & F.col("prev.value").isNotNull()
    return seqd.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.when(up & first, 1)).alias("created"),
        F.count(F.when(up & prev_up, 1)).alias("updated"),
        F.count(F.when(~up & prev_up, 1)).alias("deleted"),
        F.count(F.when(up & ~first & ~prev_up, 1)).alias("restored"),
        F.count(F.when(~up & ~prev_up, 1)).alias("redundant_deletes"))


PROFILE_CHURN_BY_DAY_SQL = "WITH " + DELIVERED_SQL + """,
s AS (SELECT ts, value IS NOT NULL AS up,
             lag(value IS NOT NULL) OVER (PARTITION BY key ORDER BY seq, log_partition, log_offset)
               AS prev_up
      FROM dck)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE up AND prev_up IS NULL) AS created,
       count(*) FILTER (WHERE up AND prev_up) AS updated,
       count(*) FILTER (WHERE NOT up AND prev_up) AS deleted,
       count(*) FILTER (WHERE up AND NOT prev_up) AS restored,
       count(*) FILTER (WHERE NOT up AND (prev_up IS NULL OR NOT prev_up)) AS redundant_deletes
FROM s GROUP BY 1"""
