import tempfile

from changejoin.__main__ import main
from changejoin.plans.changelog_jobs import table_as_of_seq
from changejoin.plans.common import seq_point
from changejoin.plans.registry import jobs
from changejoin.plans.report_jobs import HOT_KEY_REPORT_SQL
from changejoin.sources.logs import read_changes
from tests.compare import assert_same


def test_every_job_is_registered():
    names = jobs()
    assert {"live_user_table", "enrich_asof_left", "land_wire_records",
            "enrich_purchases_stream", "approx_heavy_buyers"} <= names.keys()
    assert len(names) >= 60


def test_runs_a_job_and_writes_its_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="changejoin-cli-") + "/hot"
    main(["hot_key_report", sf001, "--out", out])
    assert_same(spark.read.parquet(out), sf001, HOT_KEY_REPORT_SQL)


def test_passes_job_parameters(spark, sf001):
    cut = seq_point(read_changes(spark, sf001), 1, 3)
    out = tempfile.mkdtemp(prefix="changejoin-cli-") + "/asof"
    main(["table_as_of_seq", sf001, "--out", out, "--param", f"as_of={cut}"])
    got = sorted(spark.read.parquet(out).collect())
    assert got and got == sorted(table_as_of_seq(spark, sf001, as_of=cut).collect())
    assert all(r["seq"] <= cut for r in got)
    assert len(got) < table_as_of_seq(spark, sf001).count()
