"""Enrichment jobs: purchases and order events joined to the user table.

Snapshot jobs join against the live table of the whole changelog; as-of jobs
give each event the profile version in force when it was sent. The inner
lookup by an event's value and the left lookup by its key are the two joins
of the enrichment job; the rendered `*_sink_rows` jobs produce its output texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.functions.text import inner_text, left_text
from changejoin.operators import changelog as cl
from changejoin.operators.enrich import enrich, enrich_asof
from changejoin.plans.common import (ASOF_SQL, DELIVERED_SQL, delivered, delivered_changes,
                                     joinable_purchases, order_width)
from changejoin.sources import logs
from changejoin.sources.sinks import write_and_read

ENRICHED = ["rec_id", "seq", "key", "value", "profile", "profile_seq"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered order events with a value (their lookup key); NULL keys allowed."""
    return delivered(spark, data_dir, logs.ORDER_REFS).where(F.col("value").isNotNull())


def _width(spark: SparkSession, data_dir: str, **kw) -> dict:
    """Bucket sizing for as-of joins of purchases to changes."""
    return order_width(spark, data_dir, (logs.CHANGES, logs.PURCHASES), **kw)


def _live(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.live_table(logs.read_changes(spark, data_dir))


def enrich_inner_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events whose value is a live user key, with that user's profile."""
    return enrich(_orders(spark, data_dir), _live(spark, data_dir), "value", "inner").select(ENRICHED)


def enrich_left_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order event with the current profile of the user its value names, or NULL."""
    return enrich(_orders(spark, data_dir), _live(spark, data_dir), "value", "left").select(ENRICHED)


def enrich_left_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its buyer's current profile, or NULL."""
    return enrich(joinable_purchases(spark, data_dir), _live(spark, data_dir), "key", "left") \
        .select(ENRICHED)


def enrich_inner_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by users with a live profile, with that profile."""
    return enrich(joinable_purchases(spark, data_dir), _live(spark, data_dir), "key", "inner") \
        .select(ENRICHED)


_SNAP = "WITH " + DELIVERED_SQL + ", ev AS ({ev}) SELECT ev.rec_id, ev.seq, ev.key, ev.value, " \
        "live.profile, live.seq AS profile_seq FROM ev {how} JOIN live ON live.key = ev.{lk}"
_ORDERS_EV = "SELECT * FROM dor WHERE value IS NOT NULL"
_PURCH_EV = "SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL"
ENRICH_INNER_BY_VALUE_SQL = _SNAP.format(ev=_ORDERS_EV, how="", lk="value")
ENRICH_LEFT_BY_VALUE_SQL = _SNAP.format(ev=_ORDERS_EV, how="LEFT", lk="value")
ENRICH_LEFT_BY_KEY_SQL = _SNAP.format(ev=_PURCH_EV, how="LEFT", lk="key")
ENRICH_INNER_BY_KEY_SQL = _SNAP.format(ev=_PURCH_EV, how="", lk="key")


def enrich_asof_left(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Every purchase with its buyer's profile version in force when it was sent."""
    return enrich_asof(joinable_purchases(spark, data_dir), delivered_changes(spark, data_dir),
                       "key", "left", keyed=True, **_width(spark, data_dir, **kw)).select(ENRICHED)


def enrich_asof_inner(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Purchases whose buyer had a live profile when they were sent, with that version."""
    return enrich_asof(joinable_purchases(spark, data_dir), delivered_changes(spark, data_dir),
                       "key", "inner", **_width(spark, data_dir, **kw)).select(ENRICHED)


ENRICH_ASOF_LEFT_SQL = "WITH " + ASOF_SQL + """
SELECT rec_id, seq, key, value, vvalue AS profile,
       CASE WHEN vvalue IS NOT NULL THEN vseq END AS profile_seq FROM asofv"""
ENRICH_ASOF_INNER_SQL = "WITH " + ASOF_SQL + """
SELECT rec_id, seq, key, value, vvalue AS profile, vseq AS profile_seq
FROM asofv WHERE vvalue IS NOT NULL"""


def enrich_asof_by_time(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Every purchase with the profile version whose create time is the latest
    not after its own (ties by seq and broker position; a change at the same
    instant counts as earlier)."""
    out = enrich_asof(joinable_purchases(spark, data_dir), delivered_changes(spark, data_dir),
                      "key", "left", time="ts", tiebreak=("seq", "log_partition", "log_offset"),
                      keyed=True, **_width(spark, data_dir, col="ts", **kw))
    return out.select("rec_id", "ts", "key", "value", "profile", "profile_seq")


ENRICH_ASOF_BY_TIME_SQL = "WITH " + DELIVERED_SQL + """,
jp AS (SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL),
ver AS (SELECT p.rec_id, c.value AS vvalue, c.seq AS vseq FROM jp p JOIN dck c
          ON c.key = p.key AND c.ts <= p.ts
        QUALIFY row_number() OVER (PARTITION BY p.rec_id
                ORDER BY c.ts DESC, c.seq DESC, c.log_partition DESC, c.log_offset DESC) = 1)
SELECT jp.rec_id, jp.ts, jp.key, jp.value, ver.vvalue AS profile,
       CASE WHEN ver.vvalue IS NOT NULL THEN ver.vseq END AS profile_seq
FROM jp LEFT JOIN ver USING (rec_id)"""


def enrich_orders_asof_by_value(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Every order event with the profile, in force when it was sent, of the
    user its value names."""
    return enrich_asof(_orders(spark, data_dir), delivered_changes(spark, data_dir),
                       "value", "left", keyed=True,
                       **order_width(spark, data_dir, (logs.CHANGES, logs.ORDER_REFS),
                                     keys={logs.ORDER_REFS: "value"}, **kw)
                       ).select(ENRICHED)


ENRICH_ORDERS_ASOF_BY_VALUE_SQL = "WITH " + DELIVERED_SQL + """,
ev AS (SELECT * FROM dor WHERE value IS NOT NULL),
ver AS (SELECT e.rec_id, c.value AS vvalue, c.seq AS vseq FROM ev e JOIN dck c
          ON c.key = e.value AND c.seq <= e.seq
        QUALIFY row_number() OVER (PARTITION BY e.rec_id
                ORDER BY c.seq DESC, c.log_partition DESC, c.log_offset DESC) = 1)
SELECT ev.rec_id, ev.seq, ev.key, ev.value, ver.vvalue AS profile,
       CASE WHEN ver.vvalue IS NOT NULL THEN ver.vseq END AS profile_seq
FROM ev LEFT JOIN ver USING (rec_id)"""


def inner_sink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner output of the enrichment job: purchases whose value
    is a live user key, rendered as inner-join text under the purchase key.
    Purchase texts rarely equal a user id, so this is often empty."""
    ev = delivered(spark, data_dir, logs.PURCHASES).where(F.col("value").isNotNull())
    return (enrich(ev, _live(spark, data_dir), "value", "inner")
            .select("rec_id", "key", inner_text("value", "profile").alias("value")))


def inner_sink_rows_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join text for order events looked up by value."""
    return (enrich(_orders(spark, data_dir), _live(spark, data_dir), "value", "inner")
            .select("rec_id", "key", inner_text("value", "profile").alias("value")))


def left_sink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left output: every purchase with its buyer's current profile text,
    or a marked miss."""
    return (enrich(joinable_purchases(spark, data_dir), _live(spark, data_dir), "key", "left")
            .select("rec_id", "key", left_text("value", "profile").alias("value")))


def asof_left_sink_rows(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Left output text with the profile in force when each purchase was sent."""
    return (enrich_asof(joinable_purchases(spark, data_dir), delivered_changes(spark, data_dir),
                        "key", "left", keyed=True, **_width(spark, data_dir, **kw))
            .select("rec_id", "key", left_text("value", "profile").alias("value")))


_INNER_TEXT = "'Purchase-innerjoin=' || ev.value || ',UserInfo=[' || live.profile || ']'"
_LEFT_TEXT = ("CASE WHEN live.key IS NOT NULL THEN 'Purchase-leftjoin=' || ev.value || "
              "',UserInfo=[' || live.profile || ']' ELSE 'Purchase=' || ev.value || "
              "',UserInfo=null' END")
INNER_SINK_ROWS_SQL = "WITH " + DELIVERED_SQL + f""", ev AS (SELECT * FROM dp WHERE value IS NOT NULL)
SELECT ev.rec_id, ev.key, {_INNER_TEXT} AS value FROM ev JOIN live ON live.key = ev.value"""
INNER_SINK_ROWS_ORDERS_SQL = "WITH " + DELIVERED_SQL + f""", ev AS ({_ORDERS_EV})
SELECT ev.rec_id, ev.key, {_INNER_TEXT} AS value FROM ev JOIN live ON live.key = ev.value"""
LEFT_SINK_ROWS_SQL = "WITH " + DELIVERED_SQL + f""", ev AS ({_PURCH_EV})
SELECT ev.rec_id, ev.key, {_LEFT_TEXT} AS value FROM ev LEFT JOIN live ON live.key = ev.key"""
ASOF_LEFT_SINK_ROWS_SQL = "WITH " + ASOF_SQL + """
SELECT rec_id, key, CASE WHEN vvalue IS NOT NULL
  THEN 'Purchase-leftjoin=' || value || ',UserInfo=[' || vvalue || ']'
  ELSE 'Purchase=' || value || ',UserInfo=null' END AS value FROM asofv"""


def render_outputs(purchases: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs of the enrichment job for delivered purchases.

    inner: purchases whose value is a live key (the purchase key may be
    NULL); left: purchases with a key, hit or miss. The two use different
    lookup keys, so neither is a subset of the other and both joins run.
    """
    ev = purchases.where(F.col("value").isNotNull())
    inner = (enrich(ev, table, "value", "inner")
             .select(F.lit("inner").alias("sink"), "rec_id", "seq", "key",
                     inner_text("value", "profile").alias("value")))
    left = (enrich(ev.where(F.col("key").isNotNull()), table, "key", "left")
            .select(F.lit("left").alias("sink"), "rec_id", "seq", "key",
                    left_text("value", "profile").alias("value")))
    return inner, left


def enrich_purchases_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole enrichment job in batch.

    Reads both logs with explicit schemas, removes redelivered copies, builds
    the live table from the changelog, enriches every purchase twice (inner
    by value, left by key) and writes each output to its own table. Returns
    both outputs read back, labelled by sink.
    """
    base = out_dir or new_run_dir(spark, "enriched_purchases")
    purchases = delivered(spark, data_dir, logs.PURCHASES)
    table = cl.live_table(delivered_changes(spark, data_dir))
    inner, left = render_outputs(purchases, table)
    got_inner = write_and_read(spark, inner, f"{base}/inner")
    got_left = write_and_read(spark, left, f"{base}/left")
    return got_inner.unionByName(got_left)


ENRICH_PURCHASES_BATCH_SQL = "WITH " + DELIVERED_SQL + """,
ev AS (SELECT * FROM dp WHERE value IS NOT NULL)
SELECT 'inner' AS sink, ev.rec_id, ev.seq, ev.key,
       'Purchase-innerjoin=' || ev.value || ',UserInfo=[' || dlive.profile || ']' AS value
FROM ev JOIN dlive ON dlive.key = ev.value
UNION ALL
SELECT 'left', ev.rec_id, ev.seq, ev.key,
       CASE WHEN dlive.key IS NOT NULL
            THEN 'Purchase-leftjoin=' || ev.value || ',UserInfo=[' || dlive.profile || ']'
            ELSE 'Purchase=' || ev.value || ',UserInfo=null' END
FROM ev LEFT JOIN dlive ON dlive.key = ev.key WHERE ev.key IS NOT NULL"""


def enrich_orders_asof_inner_by_value(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Order events whose named user had a live profile when the event was sent,
    with that profile version (the inner form of the send-time lookup by value)."""
    return enrich_asof(_orders(spark, data_dir), delivered_changes(spark, data_dir), "value",
                       "inner", **order_width(spark, data_dir, (logs.CHANGES, logs.ORDER_REFS),
                                     keys={logs.ORDER_REFS: "value"}, **kw)
                       ).select(ENRICHED)


ENRICH_ORDERS_ASOF_INNER_BY_VALUE_SQL = f"""
SELECT * FROM ({ENRICH_ORDERS_ASOF_BY_VALUE_SQL}) WHERE profile_seq IS NOT NULL"""
