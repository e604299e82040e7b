"""Jobs between the logs and their raw broker form: codecs, landing, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.functions.codec import encode_utf8
from changejoin.functions.text import left_text
from changejoin.operators import changelog as cl
from changejoin.operators.delivery import first_delivery
from changejoin.operators.enrich import enrich
from changejoin.operators.landing import LANDED, as_wire, decode_records, land_records
from changejoin.plans.common import DELIVERED_SQL, delivered
from changejoin.sources import logs
from changejoin.sources.sinks import publish, write_and_read


def decode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record with key and value decoded from UTF-8 (invalid bytes
    replaced, never fatal) and flags for invalid bytes."""
    return decode_records(logs.read_wire(spark, data_dir))


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change with key and value as UTF-8 bytes; NULL stays NULL."""
    return logs.read_changes(spark, data_dir).select(
        "log_partition", "log_offset", "seq", encode_utf8("key").alias("key_bytes"),
        encode_utf8("value").alias("value_bytes"))


ENCODE_RECORDS_SQL = """
SELECT log_partition, log_offset, seq, encode(key) AS key_bytes, encode(value) AS value_bytes
FROM profile_changes"""


def _dest(problem: str = "problem") -> F.Column:
    return F.when(F.col(problem).isNotNull(), F.lit("quarantine")).otherwise(F.col("topic"))


def land_wire_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw broker records into the changelog and purchase tables.

    One write, partitioned by destination: `dest=user-table` (the changelog),
    `dest=user-purchases` (the purchases) and `dest=quarantine` (records with
    a problem). Returns every record with its problem, read back.
    """
    base = out_dir or new_run_dir(spark, "landed_wire")
    landed = land_records(logs.read_wire(spark, data_dir)).withColumn("dest", _dest())
    return write_and_read(spark, landed, base, partition_by=["dest"]).select(LANDED)


def _landed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records without problems, one per (topic, rec_id): the first sent."""
    ok = land_records(logs.read_wire(spark, data_dir)).where(F.col("problem").isNull())
    return first_delivery(ok, ["topic", "rec_id"])


def wire_live_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live user table built straight from raw records of the user topic."""
    changes = _landed_logs(spark, data_dir).where(F.col("topic") == logs.USER_TOPIC)
    return cl.live_table(changes)


def enrich_from_wire(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end from raw bytes: land, build the user table, left-enrich purchases.

    Writes the quarantine, the user table and the left output below one run
    folder; returns the left output read back.
    """
    base = out_dir or new_run_dir(spark, "enrich_from_wire")
    landed = land_records(logs.read_wire(spark, data_dir))
    write_and_read(spark, landed.where(F.col("problem").isNotNull()), f"{base}/quarantine")
    good = first_delivery(landed.where(F.col("problem").isNull()), ["topic", "rec_id"])
    table = write_and_read(spark, cl.live_table(good.where(F.col("topic") == logs.USER_TOPIC)),
                           f"{base}/user_table")
    purchases = good.where((F.col("topic") == logs.PURCHASE_TOPIC) & F.col("value").isNotNull())
    out = (enrich(purchases, table, "key", "left")
           .select("rec_id", "seq", "key", left_text("value", "profile").alias("value")))
    return write_and_read(spark, out, f"{base}/left")


def _both_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return delivered(spark, data_dir, logs.CHANGES), delivered(spark, data_dir, logs.PURCHASES)


def _published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows of both logs, each labelled with its topic."""
    changes, purchases = _both_logs(spark, data_dir)
    cols = ["rec_id", "seq", "key", "value"]
    return (changes.select(F.lit(logs.USER_TOPIC).alias("topic"), *cols)
            .unionByName(purchases.select(F.lit(logs.PURCHASE_TOPIC).alias("topic"), *cols)))


def publish_with_headers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode both delivered logs as broker records with id headers and publish
    them per topic in per-key seq order; returns the records read back."""
    base = out_dir or new_run_dir(spark, "published_records")
    rows = _published_rows(spark, data_dir)
    publish(as_wire(rows), base)
    return spark.read.parquet(base).select("topic", "rec_id", "key", "value", "headers")


def publish_input_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Producer job: publish delivered changes (tombstones kept) and purchases
    as keyed records to their topics, then read both topics back."""
    base = out_dir or new_run_dir(spark, "published_logs")
    publish(_published_rows(spark, data_dir), base)
    return spark.read.parquet(base).select("topic", "rec_id", "seq", "key", "value")


PUBLISH_INPUT_RECORDS_SQL = "WITH " + DELIVERED_SQL + """
SELECT 'user-table' AS topic, rec_id, seq, key, value FROM dc
UNION ALL SELECT 'user-purchases', rec_id, seq, key, value FROM dp"""
