"""Wire and delivery jobs, checked against SQL or a plain-Python replay."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changejoin.operators.landing import land_records
from changejoin.plans import delivery_jobs as D
from changejoin.plans import wire_jobs as W
from tests.compare import assert_same, rows_of_spark, rows_of_sql


def _wire_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "wire_records.parquet")).to_pylist()


def _dec(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _bad(b):
    if b is None:
        return False
    try:
        bytes(b).decode("utf-8")
        return False
    except UnicodeDecodeError:
        return True


def _header(headers, name):
    for h in headers or []:
        if h["key"] == name:
            return h["value"]
    return None


def _land(row):
    rid = _header(row["headers"], "rec-id")
    rec_id = int.from_bytes(rid, "big", signed=True) if rid is not None and len(rid) == 8 else None
    s = _header(row["headers"], "seq")
    seq = None
    if s is not None and re.fullmatch(rb"-?[0-9]+", bytes(s)):
        v = int(bytes(s))
        seq = v if -2**63 <= v < 2**63 else None
    if row["topic"] not in ("user-table", "user-purchases"):
        problem = "unknown_topic"
    elif _bad(row["key"]) or _bad(row["value"]):
        problem = "invalid_utf8"
    elif rec_id is None or seq is None:
        problem = "missing_id"
    elif row["key"] is None:
        problem = "null_key"
    else:
        problem = None
    ts = row["record_ts"].replace(tzinfo=None)
    return (row["topic"], row["log_partition"], row["log_offset"], ts, _dec(row["key"]),
            _dec(row["value"]), rec_id, seq, problem)


def _landed_once(data_dir):
    seen = {}
    for r in _wire_rows(data_dir):
        seen.setdefault((r["topic"], r["log_partition"], r["log_offset"]), _land(r))
    return list(seen.values())


def _live_from(landed):
    """Plain replay: first copy per (topic, rec_id), then last change per key."""
    first = {}
    for r in landed:
        if r[8] is None:
            k = (r[0], r[6])
            if k not in first or (r[7], r[1], r[2]) < (first[k][7], first[k][1], first[k][2]):
                first[k] = r
    last = {}
    for r in first.values():
        if r[0] == "user-table":
            if r[4] not in last or (r[7], r[1], r[2]) > (last[r[4]][7], last[r[4]][1], last[r[4]][2]):
                last[r[4]] = r
    table = {k: (r[5], r[7]) for k, r in last.items() if r[5] is not None}
    return first, table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sorted(rows_of_spark(W.decode_wire_records(spark, data_dir)), key=repr)
    want = sorted([(r["topic"], r["log_partition"], r["log_offset"],
                    r["record_ts"].replace(tzinfo=None), _dec(r["key"]), _dec(r["value"]),
                    _bad(r["key"]), _bad(r["value"])) for r in _wire_rows(data_dir)], key=repr)
    assert got == want
    assert any(r[6] or r[7] for r in want), "no invalid bytes in the input"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_land_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sorted(rows_of_spark(W.land_wire_records(spark, data_dir)), key=repr)
    want = sorted(_landed_once(data_dir), key=repr)
    assert got == want
    assert {r[8] for r in want} >= {None, "unknown_topic", "invalid_utf8"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wire_table_and_enrichment(spark, request, which):
    data_dir = request.getfixturevalue(which)
    first, table = _live_from(_landed_once(data_dir))
    got = sorted(rows_of_spark(W.wire_live_user_table(spark, data_dir)), key=repr)
    assert got == sorted([(k, v, s) for k, (v, s) in table.items()], key=repr)
    want = []
    for r in first.values():
        if r[0] == "user-purchases" and r[5] is not None:
            hit = table.get(r[4])
            text = (f"Purchase-leftjoin={r[5]},UserInfo=[{hit[0]}]" if hit
                    else f"Purchase={r[5]},UserInfo=null")
            want.append((r[6], r[7], r[4], text))
    got = sorted(rows_of_spark(W.enrich_from_wire(spark, data_dir)), key=repr)
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_publish_round_trip(spark, request, which):
    """Landing the published records gives back topic, id, seq, key and value."""
    data_dir = request.getfixturevalue(which)
    pub = W.publish_with_headers(spark, data_dir)
    assert pub.columns == ["topic", "rec_id", "key", "value", "headers"]
    wire = pub.select("key", "value", "topic", F.lit(0).alias("log_partition"),
                      F.monotonically_increasing_id().alias("log_offset"),
                      F.current_timestamp().alias("record_ts"), "headers")
    back = land_records(wire).select("topic", "rec_id", "seq", "key", "value")
    assert_same(back, data_dir, W.PUBLISH_INPUT_RECORDS_SQL)
    got = rows_of_spark(pub.select("topic", "rec_id", F.col("headers")[0]["key"],
                                   F.col("headers")[1]["key"], F.size("headers")))
    assert {r[2:] for r in got} == {("rec-id", "seq", 2)}
    assert_same(W.publish_input_records(spark, data_dir), data_dir, W.PUBLISH_INPUT_RECORDS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_encode_and_delivery_jobs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(W.encode_records(spark, data_dir), data_dir, W.ENCODE_RECORDS_SQL)
    assert_same(D.drop_redelivered(spark, data_dir), data_dir, D.DROP_REDELIVERED_SQL)
    assert_same(D.replay_offset_range(spark, data_dir), data_dir, D.REPLAY_OFFSET_RANGE_SQL)
    assert_same(D.select_lookup_key(spark, data_dir), data_dir, D.SELECT_LOOKUP_KEY_SQL)
    assert_same(D.drop_unjoinable(spark, data_dir), data_dir, D.DROP_UNJOINABLE_SQL)


def test_encode_decode_round_trip(spark, sf001):
    """Decoding the encoded changelog returns the strings, tombstones included."""
    from changejoin.functions.codec import decode_utf8

    enc = W.encode_records(spark, sf001)
    back = enc.select("log_partition", "log_offset", "seq", decode_utf8("key_bytes").alias("key"),
                      decode_utf8("value_bytes").alias("value"))
    _, want = rows_of_sql(sf001, "SELECT log_partition, log_offset, seq, key, value FROM profile_changes")
    assert sorted(rows_of_spark(back), key=repr) == sorted(want, key=repr)


def test_landed_records_feed_the_log_jobs(spark, odd):
    from changejoin.operators import changelog as cl
    from changejoin.operators.delivery import first_delivery
    from changejoin.operators.landing import as_log

    landed = W.land_wire_records(spark, odd)
    changes = first_delivery(as_log(landed, "user-table"))
    assert sorted(rows_of_spark(cl.live_table(changes)), key=repr) == \
        sorted(rows_of_spark(W.wire_live_user_table(spark, odd)), key=repr)
