"""The rules of enrichment on small logs, in both modes.

Profile texts, ids and purchase texts are made up for the tests.
"""

import tempfile

from pyspark.sql import functions as F

from changejoin.functions.text import inner_text, left_text
from changejoin.operators import changelog as cl
from changejoin.operators.delivery import first_delivery
from changejoin.operators.enrich import enrich, enrich_asof
from changejoin.plans.report_jobs import send_time_miss_repair
from changejoin.sources.logs import LOG_SCHEMA

# (seq, input, key, value); input is "c" for a change, "e" for an event.
EDGE = [
    (1, "c", "k1", "v1"), (2, "c", "k2", ""), (3, "c", None, "v2"), (4, "c", "k9", None),
    (5, "c", "k3", "v3"), (6, "c", "k3", None),
    (10, "e", "k1", "e1"), (11, "e", "k2", "e2"), (12, "e", "k1", None), (13, "e", None, "k1"),
    (14, "e", "K1", "e3"), (15, "e", "k9", "k1"), (16, "e", "k3", "e4"),
    (20, "c", "k3", "v4"), (20, "e", "k3", "e5"), (21, "e", "k1", "e1"),
]
EDGE_EXPECTED = {
    10: ("-", 1, 1, 1), 11: ("-", 2, 2, 2), 12: ("-", "-", "-", "-"), 13: (1, "-", "-", "-"),
    14: ("-", None, "-", None), 15: (1, None, "-", None), 16: ("-", 20, 20, None),
    20: ("-", 20, 20, 20), 21: ("-", 1, 1, 1),
}


def _logs(spark, rows):
    def frame(kind, side):
        data = [(i * 10 + side, seq, None, side, i, key, value)
                for i, (seq, k, key, value) in enumerate(rows) if k == kind]
        return spark.createDataFrame(data, LOG_SCHEMA).withColumn("ts", F.current_timestamp())
    return frame("c", 0), frame("e", 1)


def _outcomes(spark, rows):
    changes, events = _logs(spark, rows)
    events = first_delivery(events)
    table = cl.live_table(changes)
    usable = events.where(F.col("value").isNotNull())
    j1 = {r.seq: r.profile_seq for r in enrich(usable, table, "value", "inner").collect()}
    keyed = usable.where(F.col("key").isNotNull())
    j2 = {r.seq: r.profile_seq for r in enrich(keyed, table, "key", "left").collect()}
    j3 = {r.seq: r.profile_seq for r in enrich(keyed, table, "key", "inner").collect()}
    j4 = {r.seq: r.profile_seq
          for r in enrich_asof(keyed, changes, "key", "left", rows_per_bucket=2).collect()}
    out = {}
    for seq, kind, _, _ in rows:
        if kind == "e":
            out[seq] = tuple(d.get(seq, "-") for d in (j1, j2, j3, j4))
    return out


def test_outcomes(spark):
    assert _outcomes(spark, EDGE) == EDGE_EXPECTED


# One buyer deleted after a purchase, one with an empty profile, one live, one unknown.
RENDERED = [
    (1, "c", "m1", "Handle=mo"), (2, "e", "m1", "Rope (9)"), (3, "c", "m1", None), (4, "e", "m1", "Wire (8)"),
    (5, "c", "m2", ""), (6, "e", "m2", "Bolt (7)"), (7, "e", "m4", "Nail (1)"), (8, "c", "m3", "City=Oslo"),
]


def test_rendered_texts(spark):
    changes, events = _logs(spark, RENDERED)
    table = cl.live_table(changes)

    def texts(rows):
        return {r.seq: r.text for r in rows.select("seq", left_text("value", "profile").alias("text")).collect()}
    missed = {4: "Purchase=Wire (8),UserInfo=null", 7: "Purchase=Nail (1),UserInfo=null",
              6: "Purchase-leftjoin=Bolt (7),UserInfo=[]"}
    assert texts(enrich(events, table, "key", "left")) == missed | {2: "Purchase=Rope (9),UserInfo=null"}
    assert texts(enrich_asof(events, changes, "key", "left")) == missed | {
        2: "Purchase-leftjoin=Rope (9),UserInfo=[Handle=mo]"}
    inner = enrich(events.withColumn("value", F.lit("m3")), table, "value", "inner")
    assert {r.t for r in inner.select(inner_text("value", "profile").alias("t")).collect()} == {
        "Purchase-innerjoin=m3,UserInfo=[City=Oslo]"}


def test_misses_are_repaired_by_later_profiles(spark):
    """Buyers created or restored after a purchase give repair rows; one who never appears gives none."""
    changes, events = _logs(spark, [
        (1, "e", "q1", "Kite (2)"), (2, "c", "q2", "Tier=tin"), (3, "c", "q2", None), (4, "c", "q1", "City=Bern"),
        (5, "e", "q2", "Drum (3)"), (6, "e", "q3", "Vase (4)"), (8, "c", "q2", "Tier=gold"), (9, "c", "q2", "Tier=tin")])
    data_dir = tempfile.mkdtemp(prefix="changejoin-golden-")
    changes.write.parquet(f"{data_dir}/profile_changes.parquet")
    events.write.parquet(f"{data_dir}/purchase_events.parquet")
    rows = {r.seq: (r.key, r.miss, r.profile_seq, r.seq_wait, r.repaired)
            for r in send_time_miss_repair(spark, data_dir).collect()}
    assert rows == {
        1: ("q1", "no_profile_yet", 4, 3, "Purchase-leftjoin=Kite (2),UserInfo=[City=Bern]"),
        5: ("q2", "deleted", 8, 3, "Purchase-leftjoin=Drum (3),UserInfo=[Tier=gold]"),
    }
