"""The application from topic to topic. Records are made up for the tests."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changejoin.functions.codec import record_headers
from changejoin.plans.stream_jobs import enrich_topics_stream
from changejoin.plans.wire_jobs import enrich_from_wire
from changejoin.sources import logs, sinks
from changejoin.streaming import jobs as S
from tests.compare import rows_of_spark


def _put(spark, folder, step, rows):
    """Store (topic, rec_id, seq, key, value) as raw records, a file for each step."""
    df = spark.createDataFrame(rows, "topic string, rec_id long, seq long, key string, value string")
    wire = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic", F.lit(0).alias("log_partition"),
                     (F.col("seq") + 1000 * step).alias("log_offset"), F.timestamp_seconds("seq").alias("record_ts"),
                     F.lit(0).alias("ts_type"), record_headers("rec_id", "seq").alias("headers"))
    pq.write_table(wire.toArrow(), f"{folder}/wire_records-{step}.parquet")


USERS = [("user-table", 1, 1, "u1", "Ann"), ("user-table", 2, 2, "u2", "Bob"), ("user-table", 3, 3, "u2", None), ("user-table", 4, 4, "u3", "")]
BUYS = [("user-purchases", 11, 5, "u1", "Lamp"), ("user-purchases", 12, 6, "u2", "u1"), ("user-purchases", 13, 7, "u1", None)]
LATER = [("user-purchases", 14, 8, "u3", "Mug"), ("user-purchases", 11, 9, "u1", "Lamp"), ("user-audit", 15, 10, "u1", "x")]
DUE = {("left", 11, "u1", "Purchase-leftjoin=Lamp,UserInfo=[Ann]"), ("left", 12, "u2", "Purchase=u1,UserInfo=null"),
       ("inner", 12, "u2", "Purchase-innerjoin=u1,UserInfo=[Ann]")}
DUE_LATER = {("left", 14, "u3", "Purchase-leftjoin=Mug,UserInfo=[]")}


def _published(df):
    rows = [("inner" if r.topic == logs.INNER_TOPIC else "left", r.rec_id, r.key.decode(), r.value.decode()) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_application_goes_on_where_it_stopped(spark, tmp_path):
    name = f"test-{uuid.uuid4().hex}"
    _put(spark, tmp_path, 0, USERS + BUYS)
    assert _published(enrich_topics_stream(spark, str(tmp_path), application=name)) == DUE
    _put(spark, tmp_path, 1, LATER)
    for _ in range(2):
        assert _published(enrich_topics_stream(spark, str(tmp_path), application=name)) == DUE | DUE_LATER


@pytest.mark.parametrize("when", ["before", "after"])
def test_a_crash_around_publishing_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, when):
    _put(spark, tmp_path, 0, USERS + BUYS + LATER)
    real = S.publish

    def failing(df, path, **kw):
        if when == "after":
            real(df, path, **kw)
        raise RuntimeError("made up for the test")

    def run():
        S.enrich_topics(logs.read_stream(spark, str(tmp_path), logs.WIRE, schema=logs.WIRE_SCHEMA), f"{tmp_path}/work")

    monkeypatch.setattr(S, "publish", failing)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(S, "publish", real)
    run()
    assert _published(spark.read.parquet(f"{tmp_path}/work/published")) == DUE | DUE_LATER


def test_writer_gets_records_in_order(spark, tmp_path, monkeypatch):
    """What is handed to the broker's writer: bytes, id headers, and each key's records in send order in one task."""
    sent = []

    def record(df, path, fmt="parquet", **kw):
        if fmt == "kafka":
            sent.append((path, sinks.broker_records(df).withColumn("task", F.spark_partition_id()).collect()))
        else:
            sinks.publish(df, path, **kw)

    buys = [("user-purchases", 100 + i, 100 + i * 7 % 50, f"u{i % 5}", f"item {i}") for i in range(50)]
    _put(spark, tmp_path, 0, USERS + buys)
    monkeypatch.setattr(S, "publish", record)
    S.enrich_topics(logs.read_stream(spark, str(tmp_path), logs.WIRE, schema=logs.WIRE_SCHEMA), f"{tmp_path}/work", servers="broker:9092")
    (servers, rows), = sent
    assert servers == "broker:9092" and len(rows) == 50 and {r.topic for r in rows} == {logs.LEFT_TOPIC}
    for key in {bytes(r.key) for r in rows}:
        of_key = [r for r in rows if r.key == key]
        order = [int(bytes(r.headers[1].value)) for r in of_key]
        assert order == sorted(order) and len({r.task for r in of_key}) == 1
        assert all(int.from_bytes(r.headers[0].value, "big") >= 100 and r.headers[0].key == "rec-id" for r in of_key)


def test_left_output_equals_the_batch_job(spark, odd):
    left = enrich_topics_stream(spark, odd).where(F.col("topic") == logs.LEFT_TOPIC)
    got = left.select("rec_id", F.col("key").cast("string"), F.col("value").cast("string"))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(enrich_from_wire(spark, odd).drop("seq"))) != []
