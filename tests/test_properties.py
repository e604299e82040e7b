"""Random small logs against a plain-Python replay of the changelog rules."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changejoin.operators import changelog as cl
from changejoin.operators.enrich import enrich_asof
from changejoin.plans.report_jobs import send_time_miss_repair
from changejoin.sources.logs import LOG_SCHEMA

KEYS = st.sampled_from(["a", "b", "A", " a", "c"])
VALUES = st.one_of(st.none(), st.sampled_from(["", "x", "y", "z"]))
ROWS = st.lists(st.tuples(st.booleans(), KEYS, VALUES, st.integers(0, 30)), min_size=1, max_size=40)


def _replay(rows):
    """Sorted replay: per key the last change at or before each event."""
    changes = sorted((seq, i, key, value) for i, (is_change, key, value, seq) in enumerate(rows)
                     if is_change)
    out = {}
    for i, (is_change, key, value, seq) in enumerate(rows):
        if is_change or value is None:
            continue
        version = None
        for cseq, ci, ckey, cvalue in changes:
            if ckey == key and cseq <= seq:
                version = (cseq, cvalue)
        out[i] = version[0] if version and version[1] is not None else None
    last = {}
    for cseq, ci, ckey, cvalue in changes:
        last[ckey] = (cvalue, cseq)
    live = {k: v for k, v in last.items() if v[0] is not None}
    return out, live


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 5), per_bucket=st.sampled_from([1, 3, 1000]))
def test_asof_and_live_table_match_replay(spark, rows, parts, per_bucket):
    data = [(i, seq, None, 0, i, key, value) for i, (_, key, value, seq) in enumerate(rows)]
    df = spark.createDataFrame(data, LOG_SCHEMA).repartition(parts)
    kinds = {i: c for i, (c, _, _, _) in enumerate(rows)}
    is_change = F.col("rec_id").isin([i for i, c in kinds.items() if c] or [-1])
    changes, events = df.where(is_change), df.where(~is_change & F.col("value").isNotNull())
    want, live = _replay(rows)
    got = {r.rec_id: r.profile_seq for r in
           enrich_asof(events, changes, "key", "left", rows_per_bucket=per_bucket).collect()}
    assert got == want
    table = {r.key: (r.profile, r.seq) for r in cl.live_table(changes).collect()}
    assert table == live


def _repair_replay(rows):
    """Per purchase with no live version at its seq: why, and the first
    upsert of its key sent strictly later."""
    changes = sorted((seq, i, key, value) for i, (is_change, key, value, seq) in enumerate(rows)
                     if is_change)
    out = {}
    for i, (is_change, key, value, seq) in enumerate(rows):
        if is_change or value is None:
            continue
        before = [c for c in changes if c[2] == key and c[0] <= seq]
        if before and before[-1][3] is not None:
            continue
        later = [c for c in changes if c[2] == key and c[0] > seq and c[3] is not None]
        if later:
            out[i] = ("deleted" if before else "no_profile_yet", later[0][0], later[0][3])
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, per_bucket=st.sampled_from([1, 3, 1000]))
def test_miss_repair_matches_replay(spark, rows, per_bucket):
    data = [(i, seq, None, 0, i, key, value) for i, (_, key, value, seq) in enumerate(rows)]
    df = spark.createDataFrame(data, LOG_SCHEMA)
    is_change = F.col("rec_id").isin([i for i, (c, _, _, _) in enumerate(rows) if c] or [-1])
    data_dir = tempfile.mkdtemp(prefix="changejoin-prop-")
    df.where(is_change).write.parquet(f"{data_dir}/profile_changes.parquet")
    df.where(~is_change).write.parquet(f"{data_dir}/purchase_events.parquet")
    got = {r.rec_id: (r.miss, r.profile_seq, r.profile) for r in
           send_time_miss_repair(spark, data_dir, rows_per_bucket=per_bucket).collect()}
    assert got == _repair_replay(rows)
