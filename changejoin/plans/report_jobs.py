"""Monitoring, reconciliation and dead-letter reports over the two logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.functions.keys import norm_key
from changejoin.functions.text import left_text
from changejoin.functions.time import utc_day, utc_hour
from changejoin.operators import changelog as cl
from changejoin.operators.enrich import enrich_afterwards, enrich_asof, key_first_changes
from changejoin.operators.sequence import prior_max
from changejoin.operators.sketches import approx_distinct, heavy_hitters
from changejoin.plans.common import (ASOF_SQL, DELIVERED_SQL, delivered, delivered_changes,
                                     joinable_purchases, order_width)
from changejoin.sources import logs
from changejoin.sources.sinks import write_and_read


def _last_changes(changes: DataFrame) -> DataFrame:
    """Per key: seq and value of its last change (tombstone or not)."""
    return cl.latest_per_key(changes).select(
        "key", F.col("value").alias("last_value"), F.col("seq").alias("last_change_seq"))


def _asof(spark: SparkSession, data_dir: str, **kw) -> tuple[DataFrame, DataFrame]:
    changes = delivered_changes(spark, data_dir)
    width = order_width(spark, data_dir, (logs.CHANGES, logs.PURCHASES), **kw)
    return (enrich_asof(joinable_purchases(spark, data_dir), changes, "key", "left", keyed=True,
                        **width), changes)


def asof_snapshot_disagreement(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Purchases whose send-time profile differs from their current-table profile."""
    asof, changes = _asof(spark, data_dir, **kw)
    last = _last_changes(changes)
    j = asof.join(last, "key", "left")
    live_seq = F.when(F.col("last_value").isNotNull(), F.col("last_change_seq"))
    return (j.select("rec_id", "key", F.col("profile_seq").alias("asof_seq"),
                     live_seq.alias("live_seq"), F.col("profile").alias("asof_profile"),
                     F.col("last_value").alias("live_profile"))
            .where(~F.col("asof_seq").eqNullSafe(F.col("live_seq"))))


ASOF_SNAPSHOT_DISAGREEMENT_SQL = "WITH " + ASOF_SQL + """,
x AS (SELECT a.rec_id, a.key, CASE WHEN a.vvalue IS NOT NULL THEN a.vseq END AS asof_seq,
             CASE WHEN l.value IS NOT NULL THEN l.seq END AS live_seq,
             a.vvalue AS asof_profile, l.value AS live_profile
      FROM asofv a LEFT JOIN dlastc l ON l.key = a.key)
SELECT * FROM x WHERE asof_seq IS DISTINCT FROM live_seq"""


def missed_purchase_reasons(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Dead letters: purchases that found no current profile, with the reason.

    'deleted' (the key's last change is a delete), 'variant' (the key
    trimmed and lower-cased is a live key), else 'unknown'. Written to a
    dead-letter table and returned read back.
    """
    changes = delivered_changes(spark, data_dir)
    last = _last_changes(changes)
    live_keys = last.where(F.col("last_value").isNotNull()).select(
        F.col("key").alias("_live_key"))
    p = joinable_purchases(spark, data_dir).join(last, "key", "left")
    missed = p.where(F.col("last_value").isNull())
    with_variant = (missed.withColumn("_norm", norm_key("key"))
                    .join(live_keys, F.col("_norm") == F.col("_live_key"), "left"))
    reason = (F.when(F.col("last_change_seq").isNotNull(), F.lit("deleted"))
              .when(F.col("_live_key").isNotNull(), F.lit("variant"))
              .otherwise(F.lit("unknown")))
    out = with_variant.select("rec_id", "seq", "key", "value", reason.alias("reason"))
    return write_and_read(spark, out, out_dir or new_run_dir(spark, "missed_purchases"))


MISSED_PURCHASE_REASONS_SQL = "WITH " + DELIVERED_SQL + """,
jp AS (SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT jp.rec_id, jp.seq, jp.key, jp.value,
       CASE WHEN l.key IS NOT NULL THEN 'deleted'
            WHEN v.key IS NOT NULL THEN 'variant' ELSE 'unknown' END AS reason
FROM jp LEFT JOIN dlastc l ON l.key = jp.key
LEFT JOIN dlive v ON v.key = lower(trim(jp.key, ' ' || chr(9) || chr(13) || chr(10)))
WHERE l.key IS NULL OR l.value IS NULL"""


def late_profile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases sent before any change of their key, with the first profile
    that arrived afterwards. Every change of such a key is later than the
    purchase, so the key's first non-null change is the repair."""
    first = key_first_changes(delivered_changes(spark, data_dir))
    return (joinable_purchases(spark, data_dir).join(first, "key")
            .where((F.col("seq") < F.col("first_seq")) & F.col("first_profile_seq").isNotNull())
            .select("rec_id", "seq", "key", "value", F.col("first_profile").alias("profile"),
                    F.col("first_profile_seq").alias("profile_seq")))


LATE_PROFILE_BACKFILL_SQL = "WITH " + DELIVERED_SQL + """,
jp AS (SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL),
nx AS (SELECT p.rec_id, c.value AS profile, c.seq AS profile_seq FROM jp p JOIN dck c
         ON c.key = p.key AND c.seq > p.seq AND c.value IS NOT NULL
       WHERE NOT EXISTS (SELECT 1 FROM dck e WHERE e.key = p.key AND e.seq <= p.seq)
       QUALIFY row_number() OVER (PARTITION BY p.rec_id
               ORDER BY c.seq, c.log_partition, c.log_offset) = 1)
SELECT jp.rec_id, jp.seq, jp.key, jp.value, nx.profile, nx.profile_seq
FROM jp JOIN nx USING (rec_id)"""


def send_time_miss_repair(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Every purchase whose send-time left output said `UserInfo=null` but
    whose buyer later got a profile, with the first profile sent after it and
    the left text it would have carried with that profile.

    `miss` says why the purchase found nothing when sent: 'no_profile_yet'
    (no change of its key before it) or 'deleted' (its key's last change
    before it was a delete, later undone by an upsert). Two per-key ordered
    scans: the send-time version forwards in send order, then the first later
    upsert of the missed purchases backwards (negated seq and broker
    position), both split into key ranges so a hot buyer stays in bounded
    pieces. Columns: rec_id, seq, key, value, miss, profile, profile_seq,
    seq_wait, repaired.
    """
    changes = delivered_changes(spark, data_dir)
    width = order_width(spark, data_dir, (logs.CHANGES, logs.PURCHASES), **kw)
    sent = enrich_asof(joinable_purchases(spark, data_dir), changes, "key", "left", keyed=True,
                       **width)
    missed = (sent.where(F.col("profile_seq").isNull())
              .select("rec_id", "seq", "key", "value",
                      F.when(F.col("version_deleted"), F.lit("deleted"))
                      .otherwise(F.lit("no_profile_yet")).alias("miss")))
    later = enrich_afterwards(missed, changes, "inner", **width)
    return later.select("rec_id", "seq", "key", "value", "miss", "profile", "profile_seq",
                        (F.col("profile_seq") - F.col("seq")).alias("seq_wait"),
                        left_text("value", "profile").alias("repaired"))


SEND_TIME_MISS_REPAIR_SQL = "WITH " + ASOF_SQL + """,
missed AS (SELECT rec_id, seq, key, value,
                  CASE WHEN vexists THEN 'deleted' ELSE 'no_profile_yet' END AS miss
           FROM asofv WHERE vvalue IS NULL),
nx AS (SELECT m.rec_id, c.value AS profile, c.seq AS profile_seq FROM missed m JOIN dck c
         ON c.key = m.key AND c.seq > m.seq AND c.value IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY m.rec_id
               ORDER BY c.seq, c.log_partition, c.log_offset) = 1)
SELECT m.rec_id, m.seq, m.key, m.value, m.miss, nx.profile, nx.profile_seq,
       nx.profile_seq - m.seq AS seq_wait,
       'Purchase-leftjoin=' || m.value || ',UserInfo=[' || nx.profile || ']' AS repaired
FROM missed m JOIN nx USING (rec_id)"""


def enrichment_match_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Per UTC day of purchase time: purchases, current-table hits, send-time
    hits and purchases whose key has no change at all."""
    asof, changes = _asof(spark, data_dir, **kw)
    last = _last_changes(changes)
    j = asof.join(last, "key", "left")
    return (j.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count(F.when(F.col("last_value").isNotNull(), 1)).alias("live_hits"),
                 F.count(F.when(F.col("profile_seq").isNotNull(), 1)).alias("asof_hits"),
                 F.count(F.when(F.col("last_change_seq").isNull(), 1)).alias("unknown_keys")))


ENRICHMENT_MATCH_SUMMARY_SQL = "WITH " + ASOF_SQL + """
SELECT CAST(timezone('UTC', a.ts) AS DATE) AS day, count(*) AS purchases,
       count(*) FILTER (WHERE l.value IS NOT NULL) AS live_hits,
       count(*) FILTER (WHERE a.vvalue IS NOT NULL) AS asof_hits,
       count(*) FILTER (WHERE l.key IS NULL) AS unknown_keys
FROM asofv a LEFT JOIN dlastc l ON l.key = a.key GROUP BY 1"""


def key_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys that differ only by case or surrounding padding from another
    raw key, with how many delivered changes and purchases use each."""
    ch = delivered(spark, data_dir, logs.CHANGES).where(F.col("key").isNotNull())
    pu = delivered(spark, data_dir, logs.PURCHASES).where(F.col("key").isNotNull())
    per_key = (ch.select("key", F.lit(1).alias("c"), F.lit(0).alias("p"))
               .unionByName(pu.select("key", F.lit(0).alias("c"), F.lit(1).alias("p")))
               .groupBy("key").agg(F.sum("c").cast("bigint").alias("change_rows"),
                                   F.sum("p").cast("bigint").alias("purchase_rows"))
               .withColumn("norm_key", norm_key("key")))
    shared = (per_key.groupBy("norm_key").agg(F.count(F.lit(1)).alias("_variants"))
              .where(F.col("_variants") >= 2).select("norm_key"))
    return per_key.join(shared, "norm_key", "left_semi").select(
        "norm_key", "key", "change_rows", "purchase_rows")


KEY_VARIANT_REPORT_SQL = "WITH " + DELIVERED_SQL + """,
k AS (SELECT key, 1 AS c, 0 AS p FROM dc WHERE key IS NOT NULL
      UNION ALL SELECT key, 0, 1 FROM dp WHERE key IS NOT NULL),
pk AS (SELECT key, lower(trim(key, ' ' || chr(9) || chr(13) || chr(10))) AS norm_key,
              sum(c)::BIGINT AS change_rows, sum(p)::BIGINT AS purchase_rows FROM k GROUP BY key)
SELECT norm_key, key, change_rows, purchase_rows FROM pk
WHERE norm_key IN (SELECT norm_key FROM pk GROUP BY norm_key HAVING count(*) >= 2)"""


def asof_miss_reasons(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Every send-time miss with its reason: 'deleted' at that moment,
    'not_yet_created' (the key's first change came later) or 'never_created'."""
    asof, changes = _asof(spark, data_dir, **kw)
    keys = changes.select("key").distinct()
    misses = (asof.where(F.col("profile_seq").isNull())
              .join(keys.withColumn("_known", F.lit(True)), "key", "left"))
    reason = (F.when(F.col("version_deleted"), F.lit("deleted"))
              .when(F.col("_known"), F.lit("not_yet_created"))
              .otherwise(F.lit("never_created")))
    return misses.select("rec_id", "seq", "key", reason.alias("reason"))


ASOF_MISS_REASONS_SQL = "WITH " + ASOF_SQL + """
SELECT rec_id, seq, key,
       CASE WHEN vexists THEN 'deleted'
            WHEN key IN (SELECT key FROM dck) THEN 'not_yet_created'
            ELSE 'never_created' END AS reason
FROM asofv WHERE vvalue IS NULL"""


def user_purchase_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Per buyer key: purchases, first and last seq, live now, send-time hits."""
    asof, changes = _asof(spark, data_dir, **kw)
    per_buyer = asof.groupBy("key").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.when(F.col("profile_seq").isNotNull(), 1)).alias("asof_hits"))
    last = _last_changes(changes)
    return (per_buyer.join(last, "key", "left")
            .select("key", "purchases", "first_seq", "last_seq",
                    F.col("last_value").isNotNull().alias("live"),
                    "asof_hits"))


USER_PURCHASE_SUMMARY_SQL = "WITH " + ASOF_SQL + """
SELECT a.key, count(*) AS purchases, min(a.seq) AS first_seq, max(a.seq) AS last_seq,
       coalesce(bool_or(l.value IS NOT NULL), false) AS live,
       count(*) FILTER (WHERE a.vvalue IS NOT NULL) AS asof_hits
FROM asofv a LEFT JOIN dlastc l ON l.key = a.key GROUP BY a.key"""


def hot_key_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The `top` purchase keys by delivered purchases, with their share.

    Counting is a partial aggregate; the top rows come from a per-partition
    top-k merged once, and the total is a scalar subquery, not a join.
    """
    keyed = delivered(spark, data_dir, logs.PURCHASES).where(F.col("key").isNotNull())
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    top_rows = counts.orderBy(F.desc("purchases"), F.asc("key")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("purchases"), F.asc("key")))
    return top_rows.select(rank.cast("int").alias("rank"), "key", "purchases",
                           (F.col("purchases") / total).cast("double").alias("share"))


HOT_KEY_REPORT_SQL = "WITH " + DELIVERED_SQL + """,
k AS (SELECT key, count(*) AS purchases FROM dp WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, key) AS INTEGER) AS rank, key, purchases,
       purchases / (SELECT count(*) FROM dp WHERE key IS NOT NULL) AS share
FROM k ORDER BY purchases DESC, key LIMIT 20"""


def changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of change time: upserts, deletes and distinct users touched."""
    ch = delivered_changes(spark, data_dir)
    return ch.groupBy(utc_day("ts").alias("day")).agg(
        F.count("value").alias("upserts"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("deletes"),
        F.count_distinct("key").alias("users"))


CHANGES_PER_DAY_SQL = "WITH " + DELIVERED_SQL + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(value) AS upserts,
       count(*) - count(value) AS deletes, count(DISTINCT key) AS users
FROM dck GROUP BY 1"""


def live_user_count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the live table at the end of every hour, changes placed by time.

    Per (key, hour) the last change in the hour says whether the key is live
    at the hour's end; comparing with the key's previous active hour gives a
    +1/0/-1 step. A per-key window over hours (at most one row per hour a key
    changed in), then a running sum over the hour range with gaps filled.
    """
    ch = delivered_changes(spark, data_dir).withColumn(
        "hour", utc_hour("ts"))
    per_hour = ch.groupBy("key", "hour").agg(
        F.max(F.struct("ts", "seq", "log_partition", "log_offset",
                       F.col("value").isNotNull().alias("live"))).alias("_last"))
    live = F.col("_last.live").cast("int")
    step = live - F.coalesce(F.lag(live).over(Window.partitionBy("key").orderBy("hour")), F.lit(0))
    steps = (per_hour.select("hour", step.alias("step")).groupBy("hour")
             .agg(F.sum("step").alias("step")))
    hours = (ch.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
             .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    running = F.sum(F.coalesce(F.col("step"), F.lit(0))).over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (hours.join(steps, "hour", "left")
            .select(F.col("hour").alias("hour_start"), running.cast("bigint").alias("live_users")))


LIVE_USER_COUNT_BY_HOUR_SQL = "WITH " + DELIVERED_SQL + """,
hrs AS (SELECT unnest(generate_series(date_trunc('hour', timezone('UTC', min(ts))),
                                      date_trunc('hour', timezone('UTC', max(ts))),
                                      INTERVAL 1 HOUR)) AS h FROM dck),
st AS (SELECT h.h, c.key, c.value FROM hrs h JOIN dck c ON timezone('UTC', c.ts) < h.h + INTERVAL 1 HOUR
       QUALIFY row_number() OVER (PARTITION BY h.h, c.key
               ORDER BY c.ts DESC, c.seq DESC, c.log_partition DESC, c.log_offset DESC) = 1)
SELECT h AS hour_start, count(value) AS live_users FROM hrs LEFT JOIN st USING (h) GROUP BY h"""


def out_of_order_records(spark: SparkSession, data_dir: str, lateness_us: int = 3_600_000_000,
                         **kw) -> DataFrame:
    """Late purchase records: created more than `lateness_us` microseconds
    before a record appended earlier to the same log partition (default one
    hour). The running maximum of create time per partition is computed in
    offset ranges, so a partition holding most records is still split."""
    p = delivered(spark, data_dir, logs.PURCHASES)
    withmax = prior_max(p, key=F.col("log_partition"), order=F.col("log_offset"),
                        value=F.col("ts"), name="prior_max_ts",
                        **order_width(spark, data_dir, (logs.PURCHASES,), col="log_offset",
                                      keys={logs.PURCHASES: "log_partition"}, **kw))
    late_by = F.unix_micros("prior_max_ts") - F.unix_micros("ts")
    return (withmax.withColumn("late_by_us", late_by)
            .where(F.col("late_by_us") > F.lit(lateness_us))
            .select("rec_id", "log_partition", "log_offset", "ts", "prior_max_ts", "late_by_us"))


OUT_OF_ORDER_RECORDS_SQL = "WITH " + DELIVERED_SQL + """,
m AS (SELECT *, max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
      FROM dp)
SELECT rec_id, log_partition, log_offset, ts, prior_max_ts,
       epoch_us(prior_max_ts) - epoch_us(ts) AS late_by_us
FROM m WHERE epoch_us(prior_max_ts) - epoch_us(ts) > 3600000000"""


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyer keys per UTC day of purchase time, plus a row
    with day NULL for the whole log (relative standard error 1 %)."""
    p = (logs.read_purchases(spark, data_dir).where(F.col("key").isNotNull())
         .select(utc_day("ts").alias("day"), "key"))
    return approx_distinct(p, "key", "day").select("day", F.col("estimate").alias("buyers"))


APPROX_DISTINCT_BUYERS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT key)::DOUBLE AS buyers
FROM purchase_events WHERE key IS NOT NULL GROUP BY ROLLUP (1)"""


def approx_heavy_buyers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Buyer keys with at least `share` of all keyed purchase rows, with
    estimated counts, from one pass of mergeable summaries."""
    p = logs.read_purchases(spark, data_dir).where(F.col("key").isNotNull())
    return heavy_hitters(p, "key", share).select("key", F.col("estimate").alias("purchases"))


APPROX_HEAVY_BUYERS_SQL = """
SELECT key, count(*)::DOUBLE AS purchases FROM purchase_events WHERE key IS NOT NULL
GROUP BY key HAVING count(*) >= 0.01 * (SELECT count(*) FROM purchase_events WHERE key IS NOT NULL)"""


def version_age_at_purchase(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """How stale send-time enrichment is: for each purchase that found a live
    profile version when sent, how far that version lies behind it in send
    order (seq_lag) and in create time (age_us, microseconds; negative when
    the change was created after the purchase but sent before it)."""
    p = joinable_purchases(spark, data_dir)
    width = order_width(spark, data_dir, (logs.CHANGES, logs.PURCHASES), **kw)
    out = enrich_asof(p, delivered_changes(spark, data_dir), "key", "inner", carry=("ts",), **width)
    return out.select("rec_id", "key", "seq", "profile_seq",
                      (F.col("seq") - F.col("profile_seq")).alias("seq_lag"),
                      (F.unix_micros("ts") - F.unix_micros("profile_ts")).alias("age_us"))


VERSION_AGE_AT_PURCHASE_SQL = "WITH " + DELIVERED_SQL + """,
jp AS (SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL),
ver AS (SELECT p.rec_id, c.value AS vvalue, c.seq AS vseq, c.ts AS vts FROM jp p JOIN dck c
          ON c.key = p.key AND c.seq <= p.seq
        QUALIFY row_number() OVER (PARTITION BY p.rec_id
                ORDER BY c.seq DESC, c.log_partition DESC, c.log_offset DESC) = 1)
SELECT jp.rec_id, jp.key, jp.seq, ver.vseq AS profile_seq, jp.seq - ver.vseq AS seq_lag,
       epoch_us(jp.ts) - epoch_us(ver.vts) AS age_us
FROM jp JOIN ver USING (rec_id) WHERE ver.vvalue IS NOT NULL"""
