"""Jobs on stored outputs, against their SQL and against cases made up for the tests."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changejoin.functions.text import inner_text, left_text, parse_text
from changejoin.operators import changelog as cl
from changejoin.operators import outputs
from changejoin.plans import output_jobs as J
from changejoin.plans.enrich_jobs import LEFT_SINK_ROWS_SQL, enrich_purchases_batch
from changejoin.sources import logs
from changejoin.sources.sinks import read_current
from tests.compare import assert_same, rows_of_spark, rows_of_sql

JOBS = [(J.refresh_enriched_table, J.REFRESH_ENRICHED_TABLE_SQL), (J.sink_output_audit, J.SINK_OUTPUT_AUDIT_SQL),
        (J.erase_deleted_users, J.ERASE_DELETED_USERS_SQL), (J.land_enriched_output, J.LAND_ENRICHED_OUTPUT_SQL),
        (J.log_completeness_report, J.LOG_COMPLETENESS_REPORT_SQL)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_its_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _truncated(source, target, cut):
    """Copies of both logs with the records sent up to `cut`."""
    for name in (logs.CHANGES, logs.PURCHASES):
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(table.filter(pc.less_equal(table["seq"], cut)), f"{target}/{name}.parquet")


def test_refreshed_table_equals_a_full_run_however_often_it_is_refreshed(spark, odd, tmp_path):
    _, ((low, high),) = rows_of_sql(odd, "SELECT min(seq), max(seq) FROM purchase_events")
    cuts = [low + (high - low) * i // 5 for i in (1, 3, 4)] + [high * 2]
    out = str(tmp_path / "out")
    for i, cut in enumerate(cuts):
        (tmp_path / str(i)).mkdir()
        _truncated(odd, tmp_path / str(i), cut)
        J.refresh_enriched_table(spark, str(tmp_path / str(i)), cut=cuts[0] // 2 + low // 2, out_dir=out)
    full = "WITH due AS (" + J.ENRICH_PURCHASES_BATCH_SQL + ") SELECT rec_id, key, value FROM due WHERE sink = 'left'"
    assert_same(J.stored_left_output(spark, out).read().where("value IS NOT NULL").select("rec_id", "key", "value"), odd, full)
    again = J.refresh_enriched_table(spark, str(tmp_path / str(i)), out_dir=out)
    assert again.count() == 0


def test_refreshing_writes_each_part_once(spark, sf0001, tmp_path):
    """New rows that are folded into older ones at once aren't stored by themselves first."""
    J.refresh_enriched_table(spark, sf0001, out_dir=str(tmp_path))
    parts = {layer.name: {p.name for p in layer.glob("part=*")} for layer in (tmp_path / "left").glob("layer=*")}
    folded = [name for name in parts if name.endswith("-folded")]
    assert folded and all(parts[name] and not parts[name] & parts[name.removesuffix("-folded")] for name in folded)


def test_unchanged_profiles_touch_nothing(spark):
    rows = [("a", 1, "x"), ("a", 5, "x"), ("b", 1, "x"), ("b", 5, None), ("b", 6, "x"), ("c", 2, None), ("c", 7, None),
            ("d", 1, ""), ("d", 5, None), ("e", 6, ""), (None, 6, "x"), ("f", 1, "x"), ("f", 3, "y")]
    changes = spark.createDataFrame([(k, s, 0, i, v) for i, (k, s, v) in enumerate(rows)],
                                    "key string, seq long, log_partition int, log_offset long, value string")
    assert {tuple(r) for r in outputs.changed_profiles(changes, 4).collect()} == {("d", None), ("e", "")}


def test_audit_finds_one_fault_of_each_kind(spark, sf0001):
    due = enrich_purchases_batch(spark, sf0001).drop("seq").cache()
    assert outputs.audit_output(due, due).count() == 0
    ids = [r.rec_id for r in due.where("sink = 'left'").orderBy("rec_id").limit(4).collect()]
    changed = F.when(F.col("rec_id") == ids[1], F.concat("value", F.lit(" "))).otherwise(F.col("value"))
    had = (due.where(F.col("rec_id") != ids[0]).withColumn("value", changed)
           .unionByName(due.where(F.col("rec_id") == ids[2]))
           .unionByName(due.where(F.col("rec_id") == ids[3]).withColumn("rec_id", F.lit(-1).cast("long"))))
    found = {r.rec_id: (r.stored, r.repeated, r.missing, r.unexpected, r.differs, r.expected_value is None)
             for r in outputs.audit_output(had, due).where("sink = 'left'").collect()}
    assert found == {ids[0]: (0, False, True, False, False, False), ids[1]: (1, False, False, False, True, False),
                     ids[2]: (2, True, False, False, False, False), -1: (1, False, False, True, False, True)}


def test_no_profile_of_an_erased_user_is_left(spark, odd, tmp_path):
    J.erase_deleted_users(spark, odd, out_dir=str(tmp_path))
    changelog, kept = read_current(spark, f"{tmp_path}/changelog"), read_current(spark, f"{tmp_path}/output")
    raw = logs.read_changes(spark, odd)
    assert sorted(rows_of_spark(cl.live_table(changelog))) == sorted(rows_of_spark(cl.live_table(raw)))
    erased = cl.latest_per_key(raw).where("value IS NULL").select("key")
    assert erased.count() and changelog.where("value IS NOT NULL").join(erased, "key").count() == 0
    assert kept.where("sink = 'left' AND value LIKE 'Purchase-%'").join(erased, "key").count() == 0
    profiles = raw.where("length(value) > 20").join(erased, "key").select(F.col("value").alias("profile"))
    shared = raw.where("value IS NOT NULL").join(erased, "key", "left_anti").select(F.col("value").alias("profile"))
    named = F.substring_index("value", ",UserInfo=[", -1)
    # A record without a key can't be tied to a user.
    shown = kept.where("sink = 'left' AND key IS NOT NULL").withColumn("profile", named.substr(F.lit(1), F.length(named) - 1))
    assert shown.join(profiles.join(shared, "profile", "left_anti"), "profile", "left_semi").count() == 0


ODD_TEXTS = ["", "x", "a]", "[a", ",UserInfo=", ",UserInfo=null", "a,UserInfo=null,b", "line\nbreak\r\n", " é日🙂 ", "Purchase=", "null"]


def test_rendered_texts_come_apart_again(spark):
    pairs = [(p, u) for p in ODD_TEXTS for u in [*ODD_TEXTS, "a,UserInfo=[b", "]", None]]
    df = spark.createDataFrame(pairs, "p string, u string").select("p", "u", left_text("p", "u").alias("left"), inner_text("p", "u").alias("inner"))
    for r in df.withColumn("l", parse_text("left")).withColumn("i", parse_text("inner")).collect():
        assert tuple(r.l) == (r.p, r.u, r.u is not None)
        assert tuple(r.i) == ((r.p, r.u, True) if r.u is not None else (None, None, None))
    broken = [None, "", "Purchase", "Purchase=a", "Purchase=,UserInfo=nul", "Purchase-leftjoin=a,UserInfo=[b", "purchase=a,UserInfo=null",
              "Purchase-innerjoin=a]", " Purchase=a,UserInfo=null", "Purchase=a,UserInfo=null\n", "Purchase=a,UserInfo=[b]"]
    found = spark.createDataFrame([(b,) for b in broken], "v string").select(parse_text("v").alias("x")).collect()
    assert all(tuple(r.x) == (None, None, None) for r in found)


def test_faulty_records_are_kept_in_a_quarantine(spark, odd, tmp_path):
    landed = J.land_enriched_output(spark, odd, out_dir=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == landed.where("matched IS NULL").count() > 0


def test_gaps_are_found_however_long_they_are(spark):
    offsets = {("a", 0): [5, 6, 6, 7], ("a", 1): [0, 1, 3, 3, 9], ("b", 0): [2, 4_000_000_000_000], ("b", 7): [3]}
    rows = [(log, p, o) for (log, p), places in offsets.items() for o in places]
    found = outputs.offset_gaps(spark.createDataFrame(rows, "log string, log_partition int, log_offset long"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", 0, 5, 7, 3, 1, 0, None), ("a", 1, 0, 9, 4, 1, 6, 2),
        ("b", 0, 2, 4_000_000_000_000, 2, 0, 3_999_999_999_997, 3), ("b", 7, 3, 3, 1, 0, 0, None)}
