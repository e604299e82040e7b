"""Tables stored as folders of part files read like single files, as streams too."""

import tempfile
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from changejoin.functions.time import utc_day
from changejoin.plans import stream_jobs
from changejoin.sources import logs


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    out = tempfile.mkdtemp(prefix="changejoin-folders-")
    for name in (logs.CHANGES, logs.PURCHASES, logs.ORDER_REFS, logs.WIRE):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", ["read_purchase_stream", "dedupe_purchase_stream", "maintain_user_table_stream",
                                 "enrich_purchases_stream"])
def test_streams_read_folders(spark, sf0001, folders, job):
    run = getattr(stream_jobs, job)
    rows = lambda d: sorted(map(repr, run(spark, d).collect()))
    found = rows(folders)
    assert found and found == rows(sf0001)


def test_last_microsecond_of_a_distant_day(spark):
    last = spark.range(1).select(utc_day(F.lit(datetime(2369, 12, 31, 23, 59, 59, 999999, UTC))).alias("d")).first().d
    assert last.isoformat() == "2369-12-31"
