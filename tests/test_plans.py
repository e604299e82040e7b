"""Plan shape: the properties the jobs rely on to scale."""

import re

import pytest

from changejoin.plans import changelog_jobs, delivery_jobs, enrich_jobs, report_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_offset_slice_reaches_the_scan(spark, sf001):
    plan = plan_of(delivery_jobs.replay_offset_range(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(log_offset", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(log_offset", plan)


def test_reductions_combine_before_the_shuffle(spark, sf001):
    for df in (changelog_jobs.live_user_table(spark, sf001),
               delivery_jobs.drop_redelivered(spark, sf001),
               report_jobs.changes_per_day(spark, sf001)):
        plan = plan_of(df)
        assert "partial_" in plan and "Exchange" in plan


@pytest.mark.parametrize("job", [enrich_jobs.enrich_left_by_key, enrich_jobs.enrich_asof_left,
                                 enrich_jobs.left_sink_rows, report_jobs.user_purchase_summary])
def test_no_python_in_the_data_path(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(report_jobs.changes_per_day(spark, sf001))
    assert "ReadSchema: struct<rec_id:bigint,seq:bigint,ts:timestamp" in plan
    plan = plan_of(enrich_jobs.enrich_inner_by_value(spark, sf001))
    changes_scan = [ln for ln in plan.splitlines() if "profile_changes.parquet" in ln]
    assert changes_scan and all("rec_id" not in ln.split("ReadSchema")[1] for ln in changes_scan)


def test_asof_windows_never_span_a_whole_key(spark, sf001):
    """Row-level windows are partitioned by (key, bucket); only the per-bucket
    summary is scanned per key."""
    plan = plan_of(enrich_jobs.enrich_asof_left(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
    assert windows
    row_level = [w for w in windows if "_b" in w]
    assert row_level, windows
    assert all(re.fullmatch(r"_k#\d+", w.strip()) or "_b" in w for w in windows)


def _final_plan(df) -> str:
    df = df.groupBy().count()
    df.collect()
    return plan_of(df)


@pytest.fixture
def settings(spark):
    """Set Spark settings for one test."""
    before = {}

    def change(**values):
        for k, v in values.items():
            name = f"spark.sql.{k.replace('__', '.')}"
            before.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, v)
    yield change
    for k, v in before.items():
        spark.conf.set(k, v)


def test_small_lookup_table_is_broadcast_by_its_measured_size(spark, sf001):
    df = enrich_jobs.enrich_inner_by_key(spark, sf001)
    assert "broadcast" not in df._jdf.queryExecution().logical().toString().lower()
    assert "BroadcastHashJoin" in _final_plan(df)


@pytest.mark.parametrize("job", [enrich_jobs.enrich_inner_by_key, enrich_jobs.inner_sink_rows_orders])
def test_hot_key_is_split_where_the_table_is_too_large_to_broadcast(spark, sf001, settings, job):
    settings(autoBroadcastJoinThreshold="-1", adaptive__advisoryPartitionSizeInBytes="1k", shuffle__partitions="40",
             adaptive__skewJoin__skewedPartitionThresholdInBytes="1k", adaptive__skewJoin__skewedPartitionFactor="1.2",
             adaptive__coalescePartitions__enabled="false")
    assert "skew=true" in _final_plan(job(spark, sf001))


def test_miss_repair_scans_stay_in_key_ranges(spark, sf001):
    """Both ordered scans of the repair report (forward and backward) run per
    (key, bucket), and no join of it compares every pair of rows."""
    plan = plan_of(report_jobs.send_time_miss_repair(spark, sf001, rows_per_bucket=7))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
    assert len([w for w in windows if "_b" in w]) >= 2, windows
    assert all(re.fullmatch(r"_k#\d+", w.strip()) or "_b" in w for w in windows)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
