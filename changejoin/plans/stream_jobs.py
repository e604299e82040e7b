"""Streaming jobs run over the stored logs read as file streams.

Each reads its inputs as streams from `data_dir` (files `<name>.parquet`),
runs until everything available is consumed, and returns what its sinks
hold, read back. Outputs and checkpoints go to `work_dir`: running a job again
with the same one resumes after the consumed input and adds only what is new.
By default it is a fresh folder below the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir, shared_dir
from changejoin.functions.text import left_text
from changejoin.operators import changelog as cl
from changejoin.operators.landing import LANDED
from changejoin.plans.common import ASOF_SQL, DELIVERED_SQL, delivered_changes
from changejoin.plans.enrich_jobs import (ENRICH_ASOF_INNER_SQL, ENRICH_PURCHASES_BATCH_SQL,
                                          LEFT_SINK_ROWS_SQL)
from changejoin.sources import logs
from changejoin.sources.sinks import write_version
from changejoin.streaming import jobs as S

# A day's distance in seq.
ONE_DAY = 11_059_200_000_000


def _stream(spark: SparkSession, data_dir: str, name: str, schema=logs.LOG_SCHEMA) -> DataFrame:
    return logs.read_stream(spark, data_dir, name, schema=schema)


def _static_table(spark: SparkSession, table: DataFrame, base: str) -> DataFrame:
    """Store the lookup table before a stream starts; the stream joins the stored copy.
    A job that is resumed takes the table anew."""
    return write_version(spark, table, f"{base}/table")


def read_purchase_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The purchase log read as a stream from its earliest record, with an
    explicit schema, landed unchanged: every row once."""
    base = work_dir or new_run_dir(spark, "purchase_stream")
    S.copy_stream(_stream(spark, data_dir, logs.PURCHASES), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(logs.LOG_SCHEMA).parquet(f"{base}/out")


def dedupe_purchase_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The purchase stream with redelivered copies removed: each record id once."""
    base = work_dir or new_run_dir(spark, "deduped_purchases")
    S.dedupe_stream(_stream(spark, data_dir, logs.PURCHASES), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(*logs.LOG_COLUMNS)


def maintain_user_table_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The user table kept current from the changelog stream; its final state."""
    base = work_dir or new_run_dir(spark, "user_table_stream")
    S.maintain_table(_stream(spark, data_dir, logs.CHANGES), f"{base}/users", f"{base}/checkpoint")
    return S.current_table(spark, f"{base}/users")


def fan_out_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One purchase stream feeding both joins (inner by value, left by key)
    against the table of the whole changelog, fixed at start; two sinks."""
    base = work_dir or new_run_dir(spark, "fan_out")
    table = _static_table(spark, cl.live_table(logs.read_changes(spark, data_dir)), base)
    S.enrich_outputs(_stream(spark, data_dir, logs.PURCHASES), table, f"{base}/out",
                     f"{base}/checkpoint")
    return S.read_outputs(spark, f"{base}/out").select("sink", "rec_id", "key", "value")


def enrich_purchases_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole job as a restartable stream: the table built from the whole
    (delivered) changelog at start, purchases enriched twice, two sinks."""
    base = work_dir or new_run_dir(spark, "enrich_stream")
    table = _static_table(spark, cl.live_table(delivered_changes(spark, data_dir)), base)
    S.enrich_outputs(_stream(spark, data_dir, logs.PURCHASES), table, f"{base}/out",
                     f"{base}/checkpoint")
    return S.read_outputs(spark, f"{base}/out")


def enrich_stream_current(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Purchases enriched against the table as it stands when each batch runs:
    the changelog stream maintains the table, the purchase stream re-reads
    it every batch."""
    base = work_dir or new_run_dir(spark, "enrich_current")
    S.maintain_table(_stream(spark, data_dir, logs.CHANGES), f"{base}/users", f"{base}/checkpoint_table")
    S.enrich_current(_stream(spark, data_dir, logs.PURCHASES),
                     lambda: S.current_table(spark, f"{base}/users"),
                     f"{base}/out", f"{base}/checkpoint_enrich")
    return spark.read.parquet(f"{base}/out").select("rec_id", "seq", "key", "value")


def enrich_orders_stream_by_value(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Order events as a stream, each joined (inner) to the profile of the
    user its value names, from the table fixed at start."""
    base = work_dir or new_run_dir(spark, "orders_by_value")
    table = _static_table(spark, cl.live_table(logs.read_changes(spark, data_dir)), base)
    S.enrich_by_value_stream(_stream(spark, data_dir, logs.ORDER_REFS), table, f"{base}/out",
                             f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("rec_id", "key", "value", "profile")


def _ordered(spark: SparkSession, data_dir: str, base: str, logs_ended: bool) -> DataFrame:
    job = S.SendTimeEnrichment(spark, f"{base}/state", f"{base}/out")
    job.run(_stream(spark, data_dir, logs.CHANGES), _stream(spark, data_dir, logs.PURCHASES), f"{base}/checkpoint")
    if logs_ended:
        job.finish()
    return spark.read.parquet(f"{base}/out").drop("b")


def enrich_ordered_stream_inner(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                logs_ended: bool = True) -> DataFrame:
    """Streaming send-time enrichment keeping purchases whose buyer had a live
    profile when they were sent. With `logs_ended` false, purchases that the
    changelog hasn't passed yet are held for the next run."""
    base = work_dir or new_run_dir(spark, "ordered_inner")
    return (_ordered(spark, data_dir, base, logs_ended).where(F.col("profile_seq").isNotNull())
            .select("rec_id", "seq", "key", "value", "profile", "profile_seq"))


def enrich_purchases_ordered_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                    logs_ended: bool = True) -> DataFrame:
    """Streaming send-time enrichment of every purchase, rendered as left text;
    `logs_ended` as in `enrich_ordered_stream_inner`."""
    return _ordered(spark, data_dir, work_dir or new_run_dir(spark, "ordered_left"), logs_ended).select(
        "rec_id", "seq", "key", left_text("value", "profile").alias("value"), "profile_seq")


def enrich_wait_for_profile_stream(spark: SparkSession, data_dir: str, wait: int = ONE_DAY, work_dir: str | None = None,
                                   logs_ended: bool = True) -> DataFrame:
    """Purchases enriched as they arrive; those whose buyer has no profile yet are held for up to
    `wait` (in seq), so that users created just afterwards are still found.

    `outcome` says whether the profile was there ('found'), came in time
    ('waited') or not ('missed'). With `logs_ended` false, purchases still held stay so for the next run.
    """
    base = work_dir or new_run_dir(spark, "waiting_purchases")
    job = S.WaitingEnrichment(spark, f"{base}/state", f"{base}/out", wait=wait)
    job.run(_stream(spark, data_dir, logs.CHANGES), _stream(spark, data_dir, logs.PURCHASES), f"{base}/checkpoint")
    if logs_ended:
        job.finish()
    return spark.read.parquet(f"{base}/out").select(
        "rec_id", "key", left_text("value", "profile").alias("value"), "outcome", "profile_seq")


def maintain_enriched_orders_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """A table of orders with their user's current profile, kept up to date as both
    change; every change to it is published below `work_dir`/published."""
    base = work_dir or new_run_dir(spark, "enriched_orders")
    S.maintain_orders(_stream(spark, data_dir, logs.ORDER_REFS), _stream(spark, data_dir, logs.CHANGES), base)
    return S.enriched_orders(spark, base).read().where("user_id IS NOT NULL").select(S.ENRICHED_ORDER_COLS)


def enrich_purchases_live(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The job as it runs live: per batch, changes applied first, then that
    batch's purchases enriched against the table as it then stands."""
    base = work_dir or new_run_dir(spark, "enrich_live")
    S.enrich_live(_stream(spark, data_dir, logs.CHANGES), _stream(spark, data_dir, logs.PURCHASES),
                  f"{base}/state", f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("rec_id", "seq", "key", "value", "profile_seq")


def land_wire_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Raw broker records landed continuously per destination, restartable."""
    base = work_dir or new_run_dir(spark, "wire_stream")
    S.land_wire_stream(_stream(spark, data_dir, logs.WIRE, schema=logs.WIRE_SCHEMA),
                       f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(LANDED)


def enrich_topics_stream(spark: SparkSession, data_dir: str, application: str | None = None,
                         servers: str | None = None) -> DataFrame:
    """The whole job from topic to topic: both input topics read as streams, both outputs published.

    `application` names a lasting folder below the shared one: the job goes on
    where its last run under that name stopped. With `servers` the topics are
    read from and written to a broker instead of `data_dir`. Returns every
    record published so far: topic, rec_id, key and value in bytes.
    """
    base = f"{shared_dir(spark)}/changejoin/applications/{application}" if application else new_run_dir(spark, "enrich_topics")
    wire = (logs.read_broker_stream(spark, servers, f"{logs.USER_TOPIC},{logs.PURCHASE_TOPIC}") if servers
            else _stream(spark, data_dir, logs.WIRE, schema=logs.WIRE_SCHEMA))
    S.enrich_topics(wire, base, application or "enrich-topics", servers)
    return spark.read.parquet(f"{base}/published").select("topic", "rec_id", "key", "value")


def write_enriched_sink(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The left output appended from a purchase stream to a folder, read back."""
    base = work_dir or new_run_dir(spark, "left_sink")
    table = _static_table(spark, cl.live_table(logs.read_changes(spark, data_dir)), base)
    S.left_output_stream(_stream(spark, data_dir, logs.PURCHASES), table, f"{base}/out",
                         f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("rec_id", "key", "value")


# Reference SQL of the final results (DuckDB dialect), for the tests.
READ_PURCHASE_STREAM_SQL = "SELECT * FROM purchase_events"
MAINTAIN_USER_TABLE_STREAM_SQL = "WITH " + DELIVERED_SQL + "SELECT key, profile, seq FROM live"
FAN_OUT_STREAM_SQL = "WITH " + DELIVERED_SQL + """,
ev AS (SELECT * FROM dp WHERE value IS NOT NULL)
SELECT 'inner' AS sink, ev.rec_id, ev.key,
       'Purchase-innerjoin=' || ev.value || ',UserInfo=[' || live.profile || ']' AS value
FROM ev JOIN live ON live.key = ev.value
UNION ALL
SELECT 'left', ev.rec_id, ev.key,
       CASE WHEN live.key IS NOT NULL
            THEN 'Purchase-leftjoin=' || ev.value || ',UserInfo=[' || live.profile || ']'
            ELSE 'Purchase=' || ev.value || ',UserInfo=null' END
FROM ev LEFT JOIN live ON live.key = ev.key WHERE ev.key IS NOT NULL"""
ENRICH_PURCHASES_STREAM_SQL = ENRICH_PURCHASES_BATCH_SQL
ENRICH_STREAM_CURRENT_SQL = "WITH " + DELIVERED_SQL + """,
ev AS (SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT ev.rec_id, ev.seq, ev.key,
       CASE WHEN live.key IS NOT NULL
            THEN 'Purchase-leftjoin=' || ev.value || ',UserInfo=[' || live.profile || ']'
            ELSE 'Purchase=' || ev.value || ',UserInfo=null' END AS value
FROM ev LEFT JOIN live ON live.key = ev.key"""
ENRICH_ORDERS_STREAM_BY_VALUE_SQL = "WITH " + DELIVERED_SQL + """
SELECT e.rec_id, e.key, e.value, live.profile FROM dor e JOIN live ON live.key = e.value"""
ENRICH_ORDERED_STREAM_INNER_SQL = ENRICH_ASOF_INNER_SQL
ENRICH_PURCHASES_ORDERED_STREAM_SQL = "WITH " + ASOF_SQL + """
SELECT rec_id, seq, key, CASE WHEN vvalue IS NOT NULL
  THEN 'Purchase-leftjoin=' || value || ',UserInfo=[' || vvalue || ']'
  ELSE 'Purchase=' || value || ',UserInfo=null' END AS value,
  CASE WHEN vvalue IS NOT NULL THEN vseq END AS profile_seq FROM asofv"""
ENRICH_WAIT_FOR_PROFILE_STREAM_SQL = "WITH " + ASOF_SQL + f""",
after AS (SELECT p.rec_id, c.value AS avalue, c.seq AS aseq FROM asofv p JOIN dck c
            ON c.key = p.key AND c.seq > p.seq AND c.value IS NOT NULL WHERE p.vvalue IS NULL
          QUALIFY row_number() OVER (PARTITION BY p.rec_id ORDER BY c.seq, c.log_partition, c.log_offset) = 1),
judged AS (SELECT p.*, CASE WHEN vvalue IS NOT NULL THEN 'found' WHEN aseq - p.seq <= {ONE_DAY} THEN 'waited' ELSE 'missed' END AS outcome,
                  avalue, aseq FROM asofv p LEFT JOIN after USING (rec_id))
SELECT rec_id, key, CASE WHEN outcome = 'missed' THEN 'Purchase=' || value || ',UserInfo=null'
                         ELSE 'Purchase-leftjoin=' || value || ',UserInfo=[' || coalesce(vvalue, avalue) || ']' END AS value,
       outcome, CASE outcome WHEN 'found' THEN vseq WHEN 'waited' THEN aseq END AS profile_seq
FROM judged"""
MAINTAIN_ENRICHED_ORDERS_STREAM_SQL = "WITH " + DELIVERED_SQL + """,
last_orders AS (SELECT * FROM order_refs WHERE key IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1)
SELECT o.key AS order_id, o.value AS user_id, o.seq AS order_seq, live.profile, live.seq AS profile_seq
FROM last_orders o LEFT JOIN live ON live.key = o.value WHERE o.value IS NOT NULL"""
WRITE_ENRICHED_SINK_SQL = LEFT_SINK_ROWS_SQL
