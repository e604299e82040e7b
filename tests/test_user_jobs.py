"""Histories of users, and faulty changes undone, against their SQL and their own laws."""

import pytest
from pyspark.sql import functions as F

from changejoin.operators import changelog as cl
from changejoin.plans import user_jobs as J
from changejoin.plans.common import delivered_changes
from changejoin.sources import logs
from tests.compare import assert_same, rows_of_spark

JOBS = [(J.user_timeline, J.USER_TIMELINE_SQL), (J.undo_bad_changes, J.UNDO_BAD_CHANGES_SQL)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_its_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
    # The same again with users cut into many pieces.
    assert_same(job(spark, data_dir, rows_per_bucket=20), data_dir, sql)


def test_restoring_records_give_the_table_of_the_good_changes(spark, sf0001):
    changes = delivered_changes(spark, sf0001)
    fixes = J.undo_bad_changes(spark, sf0001).where(F.col("topic") == logs.USER_TOPIC)
    last = changes.agg(F.max("seq")).first()[0]
    after = changes.select("key", "value", "seq", "log_partition", "log_offset").unionByName(
        fixes.select("key", "value", F.lit(last + 1).alias("seq"), F.lit(0).alias("log_partition"), F.col("rec_id").alias("log_offset")))
    good = changes.where(~F.col("seq").between(J.BAD_AFTER + 1, J.BAD_THROUGH))
    assert fixes.count() and sorted(rows_of_spark(cl.live_table(after).select("key", "profile"))) == sorted(
        rows_of_spark(cl.live_table(good).select("key", "profile")))
