"""Streaming jobs: final results equal the batch results, for any cut into
micro-batches and with restarts on the same checkpoint."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from changejoin.plans import stream_jobs as J
from changejoin.plans.enrich_jobs import ENRICH_PURCHASES_BATCH_SQL
from changejoin.plans.changelog_jobs import LIVE_USER_TABLE_SQL
from changejoin.plans.delivery_jobs import DROP_REDELIVERED_SQL
from changejoin.plans.wire_jobs import land_wire_records
from changejoin.operators import changelog as cl
from changejoin.operators.enrich import enrich_waiting
from changejoin.sources import logs
from changejoin.streaming import jobs as S
from tests.compare import assert_same, rows_of_spark, rows_of_sql

WHOLE = [
    ("read_purchase_stream", J.read_purchase_stream, J.READ_PURCHASE_STREAM_SQL),
    ("maintain_user_table_stream", J.maintain_user_table_stream, J.MAINTAIN_USER_TABLE_STREAM_SQL),
    ("fan_out_stream", J.fan_out_stream, J.FAN_OUT_STREAM_SQL),
    ("enrich_purchases_stream", J.enrich_purchases_stream, J.ENRICH_PURCHASES_STREAM_SQL),
    ("enrich_stream_current", J.enrich_stream_current, J.ENRICH_STREAM_CURRENT_SQL),
    ("enrich_orders_stream_by_value", J.enrich_orders_stream_by_value,
     J.ENRICH_ORDERS_STREAM_BY_VALUE_SQL),
    ("enrich_ordered_stream_inner", J.enrich_ordered_stream_inner,
     J.ENRICH_ORDERED_STREAM_INNER_SQL),
    ("enrich_purchases_ordered_stream", J.enrich_purchases_ordered_stream,
     J.ENRICH_PURCHASES_ORDERED_STREAM_SQL),
    ("enrich_wait_for_profile_stream", J.enrich_wait_for_profile_stream, J.ENRICH_WAIT_FOR_PROFILE_STREAM_SQL),
    ("maintain_enriched_orders_stream", J.maintain_enriched_orders_stream, J.MAINTAIN_ENRICHED_ORDERS_STREAM_SQL),
    ("write_enriched_sink", J.write_enriched_sink, J.WRITE_ENRICHED_SINK_SQL),
]


@pytest.mark.parametrize("name,job,sql", WHOLE, ids=[c[0] for c in WHOLE])
def test_whole_stream_equals_batch(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_dedupe_keeps_each_record_once(spark, odd):
    assert_same(J.dedupe_purchase_stream(spark, odd), odd, DROP_REDELIVERED_SQL)


def test_land_wire_stream_equals_batch(spark, odd):
    want = rows_of_spark(land_wire_records(spark, odd))
    got = rows_of_spark(J.land_wire_stream(spark, odd))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _stage(src_dir, names, cuts):
    """Copy tables into a new folder as one file per seq range (cut points)."""
    folder = tempfile.mkdtemp(prefix="changejoin-stage-")
    parts = {}
    for name in names:
        t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        bounds = [None, *cuts, None]
        files = []
        for i in range(len(bounds) - 1):
            mask = pc.is_valid(t["seq"]) if name != "wire_records" else None
            lo, hi = bounds[i], bounds[i + 1]
            if lo is not None:
                mask = pc.and_(mask, pc.greater_equal(t["seq"], lo))
            if hi is not None:
                mask = pc.and_(mask, pc.less(t["seq"], hi))
            files.append((f"{name}-{i:03d}.parquet", t.filter(mask)))
        parts[name] = files
    return folder, parts


def _cuts(src_dir, n):
    t = pq.read_table(os.path.join(src_dir, "purchase_events.parquet"), columns=["seq"])
    lo, hi = pc.min(t["seq"]).as_py(), pc.max(t["seq"]).as_py()
    return [lo + (hi - lo) * i // n for i in range(1, n)]


def _publish(folder, parts, step):
    for name, files in parts.items():
        fname, table = files[step]
        pq.write_table(table, os.path.join(folder, fname))


@pytest.mark.parametrize("pieces", [3, 5])
def test_jobs_across_cuts_and_restarts(spark, odd, pieces):
    """Feed both logs in seq ranges, restarting the queries after each range."""
    folder, parts = _stage(odd, [logs.CHANGES, logs.PURCHASES], _cuts(odd, pieces))
    out = tempfile.mkdtemp(prefix="changejoin-out-")
    for step in range(pieces):
        _publish(folder, parts, step)
        S.maintain_table(logs.read_stream(spark, folder, logs.CHANGES, max_files_per_trigger=1),
                         f"{out}/users", f"{out}/ck_table")
        S.enrich_live(logs.read_stream(spark, folder, logs.CHANGES),
                      logs.read_stream(spark, folder, logs.PURCHASES),
                      f"{out}/live_state", f"{out}/live", f"{out}/ck_live")
        S.enrich_outputs(logs.read_stream(spark, folder, logs.PURCHASES),
                         _final_table(spark, odd), f"{out}/outputs", f"{out}/ck_outputs")
        S.enrich_current(logs.read_stream(spark, folder, logs.PURCHASES),
                         lambda: S.current_table(spark, f"{out}/users"),
                         f"{out}/current", f"{out}/ck_current")
    current = spark.read.parquet(f"{out}/current").drop("b")
    assert_same(current, odd, f"""SELECT rec_id, seq, key, value FROM
                ({_live_mode_sql(_cuts(odd, pieces), delivered_changes=False)})""")
    assert_same(S.current_table(spark, f"{out}/users"), odd, LIVE_USER_TABLE_SQL)
    assert_same(S.read_outputs(spark, f"{out}/outputs"), odd, ENRICH_PURCHASES_BATCH_SQL)
    live = spark.read.parquet(f"{out}/live").drop("b")
    assert_same(live, odd, _live_mode_sql(_cuts(odd, pieces)))


@pytest.mark.parametrize("changes_at,purchases_at", [((1, 2), (3, 4)), ((3, 4), (1, 2)), ((), (1, 3)), ((2, 3, 4), ())])
def test_send_time_stream_for_logs_cut_at_different_points(spark, odd, changes_at, purchases_at):
    """Each log arrives in pieces of its own, either ahead of the other, with a restart after each."""
    points, out = _cuts(odd, 5), tempfile.mkdtemp(prefix="changejoin-out-")
    folder, changes = _stage(odd, [logs.CHANGES], [points[i - 1] for i in changes_at])
    _, purchases = _stage(odd, [logs.PURCHASES], [points[i - 1] for i in purchases_at])
    steps = max(len(changes_at), len(purchases_at)) + 1
    for step in range(steps):
        for parts in (changes, purchases):
            if step < len(*parts.values()):
                _publish(folder, parts, step)
        J.enrich_purchases_ordered_stream(spark, folder, f"{out}/left", logs_ended=step == steps - 1)
    found = J.enrich_purchases_ordered_stream(spark, folder, f"{out}/left")
    assert_same(found, odd, J.ENRICH_PURCHASES_ORDERED_STREAM_SQL)


def test_waiting_purchases_and_order_table_across_cuts(spark, odd, tmp_path):
    """Profiles come late, orders and purchases early, with a restart after each piece."""
    folder, parts = _stage(odd, [logs.CHANGES, logs.PURCHASES, logs.ORDER_REFS], _cuts(odd, 3))
    arrivals = [{logs.CHANGES: (0,), logs.PURCHASES: (0, 1), logs.ORDER_REFS: (0, 1)},
                {logs.CHANGES: (1, 2), logs.PURCHASES: (2,), logs.ORDER_REFS: (2,)}]
    for last, step in enumerate(arrivals):
        for name, pieces in step.items():
            for piece in pieces:
                _publish(folder, {name: parts[name]}, piece)
        waited = J.enrich_wait_for_profile_stream(spark, folder, work_dir=str(tmp_path / "waiting"), logs_ended=bool(last))
        orders = J.maintain_enriched_orders_stream(spark, folder, str(tmp_path / "orders"))
    assert_same(waited, odd, J.ENRICH_WAIT_FOR_PROFILE_STREAM_SQL)
    assert_same(orders, odd, J.MAINTAIN_ENRICHED_ORDERS_STREAM_SQL)
    # The last record published for each order is its row in the table; removed orders have none.
    sent = spark.read.option("basePath", str(tmp_path / "orders/published")).parquet(str(tmp_path / "orders/published"))
    last_sent = sent.groupBy("key").agg({"b": "max"}).withColumnRenamed("max(b)", "b").join(sent, ["key", "b"])
    assert last_sent.count() == sent.select("key").distinct().count()
    assert {r.key for r in last_sent.where("value IS NOT NULL").collect()} == {r.order_id for r in orders.collect()}


def test_both_logs_are_stored_apart_and_scanned_whole(spark, tmp_path, monkeypatch):
    """No key is heavy, so none is cut. Copies, rows without key or value and a batch of one log alone change nothing."""
    def put(name, step, rows):
        table = spark.createDataFrame([(i, s, None, 0, s, k, v) for i, s, k, v in rows], logs.LOG_SCHEMA)
        pq.write_table(table.toArrow(), f"{tmp_path}/{name}-{step}.parquet")

    monkeypatch.setattr(S, "bucket_plan", None)
    put(logs.CHANGES, 0, [(1, 10, "u", "old"), (1, 10, "u", "old"), (2, 11, None, "nobody")])
    put(logs.PURCHASES, 0, [(7, 12, "u", "x"), (7, 12, "u", "x"), (8, 13, None, "x"), (9, 14, "u", None), (6, 15, "other", "x")])
    J.enrich_ordered_stream_inner(spark, str(tmp_path), f"{tmp_path}/work", logs_ended=False)
    put(logs.PURCHASES, 1, [(7, 12, "u", "x"), (5, 16, "u", "y")])
    found = J.enrich_ordered_stream_inner(spark, str(tmp_path), f"{tmp_path}/work")
    assert sorted((r.rec_id, r.profile) for r in found.collect()) == [(5, "old"), (7, "old")]
    assert {"side=0", "side=1"} <= set(os.listdir(f"{tmp_path}/work/state/delivered/b={0:012d}"))


def test_only_purchases_without_a_profile_are_looked_up_again(spark):
    log = lambda rows: spark.createDataFrame([(i, s, None, 0, s, k, v) for i, s, k, v in rows], logs.LOG_SCHEMA)
    changes = log([(1, 10, "a", "old"), (2, 30, "a", None), (3, 35, "b", ""), (4, 60, "a", "new"), (5, 20, "c", None)])
    purchases = log([(1, 10, "a", "x"), (2, 29, "a", "x"), (3, 31, "a", "x"), (4, 55, "a", "x"), (5, 30, "b", "x"),
                     (6, 40, "b", "x"), (7, 25, "c", "x"), (8, 1, "d", "x"), (9, 95, "d", "x")])
    stored = {}
    keep = lambda rows, name: stored.setdefault(name, rows)
    known = enrich_waiting(purchases, changes, 10, 100, keep)
    assert {r.rec_id: (r.outcome, r.profile, r.profile_seq) for r in known.collect()} == {
        1: ("found", "old", 10), 2: ("found", "old", 10), 3: ("missed", None, None), 4: ("waited", "new", 60), 5: ("waited", "", 35),
        6: ("found", "", 35), 7: ("missed", None, None), 8: ("missed", None, None), 9: (None, None, None)}
    assert stored["sent"].count() == 9 and {r.rec_id for r in stored["later"].collect()} == {3, 4, 5, 7, 8, 9}
    assert enrich_waiting(purchases.limit(0), changes, 10).count() == 0


@pytest.mark.parametrize("job,sql", [
    (J.enrich_ordered_stream_inner, J.ENRICH_ORDERED_STREAM_INNER_SQL),
    (J.enrich_wait_for_profile_stream, J.ENRICH_WAIT_FOR_PROFILE_STREAM_SQL)])
def test_send_time_streams_cut_heavy_keys(spark, odd, monkeypatch, job, sql):
    """With buckets of a few rows, some keys are heavy and others stay whole."""
    found, heavy, plan = [], S.heavy_keys, S.bucket_plan
    monkeypatch.setattr(S, "heavy_keys", lambda df, key: found.append(heavy(df, key, 5)) or found[-1])
    monkeypatch.setattr(S, "bucket_plan", lambda df, t: plan(df, t, 5))
    assert_same(job(spark, odd), odd, sql)
    assert any(not keys.isEmpty() for keys in found)


def test_early_purchase_sees_the_version_of_its_time(spark, tmp_path):
    """Changes at 10 and 30 come first, the purchase sent between them later."""
    def put(name, step, rows):
        table = spark.createDataFrame([(i, s, None, 0, s, "u", v) for i, s, v in rows], logs.LOG_SCHEMA)
        pq.write_table(table.toArrow(), f"{tmp_path}/{name}-{step}.parquet")

    put(logs.CHANGES, 0, [(1, 10, "old"), (2, 30, "new")])
    put(logs.PURCHASES, 0, [(9, 31, "waits")])
    first = J.enrich_ordered_stream_inner(spark, str(tmp_path), f"{tmp_path}/work", logs_ended=False)
    assert first.count() == 0
    put(logs.PURCHASES, 1, [(8, 20, "late")])
    put(logs.CHANGES, 1, [(3, 31, "newer"), (4, 40, None)])
    found = J.enrich_ordered_stream_inner(spark, str(tmp_path), f"{tmp_path}/work", logs_ended=False)
    assert {(r.rec_id, r.profile) for r in found.collect()} == {(8, "old"), (9, "newer")}


@pytest.mark.parametrize("job,sql", [
    (J.maintain_user_table_stream, J.MAINTAIN_USER_TABLE_STREAM_SQL), (J.enrich_stream_current, J.ENRICH_STREAM_CURRENT_SQL),
    (J.enrich_purchases_ordered_stream, J.ENRICH_PURCHASES_ORDERED_STREAM_SQL)], ids=["table", "current", "ordered"])
def test_state_needs_no_success_markers(spark, sf0001, job, sql):
    name = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(name, "false")
    try:
        assert_same(job(spark, sf0001), sf0001, sql)
    finally:
        spark.conf.unset(name)


@pytest.mark.parametrize("job,sql", [
    (J.read_purchase_stream, J.READ_PURCHASE_STREAM_SQL), (J.dedupe_purchase_stream, DROP_REDELIVERED_SQL),
    (J.enrich_purchases_stream, J.ENRICH_PURCHASES_STREAM_SQL), (J.write_enriched_sink, J.WRITE_ENRICHED_SINK_SQL)],
    ids=["read", "dedupe", "enrich", "sink"])
def test_jobs_resume_in_their_work_dir(spark, sf0001, tmp_path, job, sql):
    """A second run takes in only what came since; a third finds nothing new."""
    folder, parts = _stage(sf0001, [logs.PURCHASES], _cuts(sf0001, 2))
    shutil.copy(f"{sf0001}/{logs.CHANGES}.parquet", folder)
    counts = []
    for step in (0, 1, 1):
        _publish(folder, parts, step)
        counts.append(job(spark, folder, work_dir=f"{tmp_path}/work").count())
    assert 0 < counts[0] < counts[1] == counts[2]
    assert_same(job(spark, folder, work_dir=f"{tmp_path}/work"), sf0001, sql)


def _live_mode_sql(cuts, delivered_changes=True):
    """A purchase delivered in the batch of seq range [c(i-1), c(i)) sees every
    (delivered) change of that batch and the ones before it."""
    bound = "CASE " + " ".join(f"WHEN p.seq < {c} THEN {c}" for c in cuts) + \
        " ELSE 9223372036854775807 END"
    return f"""
WITH dc AS (SELECT * FROM profile_changes
            {"QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY seq, log_partition, "
             "log_offset) = 1" if delivered_changes else ""}),
dp AS (SELECT * FROM purchase_events
       QUALIFY row_number() OVER (PARTITION BY rec_id
               ORDER BY seq, log_partition, log_offset) = 1),
p AS (SELECT p.*, {bound} AS seen FROM dp p WHERE key IS NOT NULL AND value IS NOT NULL),
v AS (SELECT p.rec_id, c.value, c.seq FROM p JOIN dc c ON c.key = p.key AND c.seq < p.seen
      QUALIFY row_number() OVER (PARTITION BY p.rec_id
              ORDER BY c.seq DESC, c.log_partition DESC, c.log_offset DESC) = 1)
SELECT p.rec_id, p.seq, p.key,
       CASE WHEN v.value IS NOT NULL THEN 'Purchase-leftjoin=' || p.value || ',UserInfo=[' || v.value || ']'
            ELSE 'Purchase=' || p.value || ',UserInfo=null' END AS value,
       CASE WHEN v.value IS NOT NULL THEN v.seq END AS profile_seq
FROM p LEFT JOIN v USING (rec_id)"""


def _final_table(spark, data_dir):
    from changejoin.plans.common import delivered_changes
    return cl.live_table(delivered_changes(spark, data_dir))


def test_restart_without_new_input_adds_nothing(spark, odd):
    folder, parts = _stage(odd, [logs.PURCHASES], [])
    _publish(folder, parts, 0)
    out = tempfile.mkdtemp(prefix="changejoin-out-")
    for _ in range(2):
        S.dedupe_stream(logs.read_stream(spark, folder, logs.PURCHASES), f"{out}/d", f"{out}/ck")
    got = spark.read.parquet(f"{out}/d").drop("b")
    assert got.count() == got.select("rec_id").distinct().count()
    _, want = rows_of_sql(odd, "SELECT count(DISTINCT rec_id) FROM purchase_events")
    assert got.count() == want[0][0]


def test_wire_stream_across_cuts(spark, odd):
    """Re-read copies spread over several files still land once."""
    t = pq.read_table(os.path.join(odd, "wire_records.parquet"))
    folder = tempfile.mkdtemp(prefix="changejoin-stage-")
    out = tempfile.mkdtemp(prefix="changejoin-out-")
    n = t.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pq.write_table(t.slice(a, b - a), os.path.join(folder, f"wire_records-{i:03d}.parquet"))
        S.land_wire_stream(logs.read_stream(spark, folder, logs.WIRE, schema=logs.WIRE_SCHEMA),
                           f"{out}/landed", f"{out}/ck")
    got = rows_of_spark(spark.read.parquet(f"{out}/landed").select(
        "topic", "log_partition", "log_offset", "record_ts", "key", "value", "rec_id", "seq",
        "problem"))
    want = rows_of_spark(land_wire_records(spark, odd))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_bounded_retention_keeps_in_time_records(spark, odd):
    """With a retention longer than any lateness, bounded state changes nothing."""
    out = tempfile.mkdtemp(prefix="changejoin-out-")
    S.dedupe_stream(logs.read_stream(spark, odd, logs.PURCHASES), f"{out}/d", f"{out}/ck",
                    retention="3650 days")
    assert_same(spark.read.parquet(f"{out}/d").select(*logs.LOG_COLUMNS), odd,
                DROP_REDELIVERED_SQL)


def test_batch_retried_after_failure_between_sinks(spark, odd, monkeypatch):
    """The first attempt fails after writing the inner output; the restart on
    the same checkpoint re-runs the batch and leaves every row once."""
    from changejoin.streaming import jobs as jobs_module

    real_write = jobs_module.write_table
    calls = {"n": 0}

    def failing_write(df, path, *a, **k):
        real_write(df, path, *a, **k)
        if "sink=inner" in path and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("simulated executor loss between the two writes")

    folder, parts = _stage(odd, [logs.PURCHASES], [])
    _publish(folder, parts, 0)
    out = tempfile.mkdtemp(prefix="changejoin-out-")
    table = _final_table(spark, odd)
    monkeypatch.setattr(jobs_module, "write_table", failing_write)
    with pytest.raises(Exception):
        S.enrich_outputs(logs.read_stream(spark, folder, logs.PURCHASES), table,
                         f"{out}/outputs", f"{out}/ck")
    monkeypatch.setattr(jobs_module, "write_table", real_write)
    S.enrich_outputs(logs.read_stream(spark, folder, logs.PURCHASES), table,
                     f"{out}/outputs", f"{out}/ck")
    assert_same(S.read_outputs(spark, f"{out}/outputs"), odd, ENRICH_PURCHASES_BATCH_SQL)


def test_enrichment_streamed_from_raw_records(spark, odd):
    """Raw records land as a stream; the landed purchases stream into the
    enrichment job against the table of the landed changelog."""
    from changejoin.operators.delivery import first_delivery
    from changejoin.operators.landing import as_log
    from changejoin.plans.wire_jobs import enrich_from_wire

    out = tempfile.mkdtemp(prefix="changejoin-out-")
    S.land_wire_stream(logs.read_stream(spark, odd, logs.WIRE, schema=logs.WIRE_SCHEMA),
                       f"{out}/landed", f"{out}/ck_land")
    landed = spark.read.parquet(f"{out}/landed")
    table = cl.live_table(first_delivery(as_log(landed, logs.USER_TOPIC)))
    S.enrich_outputs(S.landed_log_stream(spark, f"{out}/landed", logs.PURCHASE_TOPIC), table,
                     f"{out}/outputs", f"{out}/ck_enrich")
    left = S.read_outputs(spark, f"{out}/outputs").where("sink = 'left'").drop("sink")
    assert sorted(rows_of_spark(left), key=repr) == \
        sorted(rows_of_spark(enrich_from_wire(spark, odd)), key=repr)
