import pytest
from pyspark.sql import functions as F

from changejoin.plans import changelog_jobs as J
from changejoin.plans import enrich_jobs as E
from tests.compare import assert_same

CASES = [
    ("latest_per_key", J.latest_per_key, J.LATEST_PER_KEY_SQL),
    ("live_user_table", J.live_user_table, J.LIVE_USER_TABLE_SQL),
    ("table_as_of_seq", J.table_as_of_seq, J.TABLE_AS_OF_SEQ_SQL),
    ("user_table_at_time", J.user_table_at_time, J.USER_TABLE_AT_TIME_SQL),
    ("read_changelog", J.read_changelog, J.READ_CHANGELOG_SQL),
    ("compact_changelog", J.compact_changelog, J.COMPACT_CHANGELOG_SQL),
    ("merge_change_batch", J.merge_change_batch, J.MERGE_CHANGE_BATCH_SQL),
    ("fold_change_batches", J.fold_change_batches, J.FOLD_CHANGE_BATCHES_SQL),
    ("snapshot_diff", J.snapshot_diff, J.SNAPSHOT_DIFF_SQL),
    ("deleted_user_keys", J.deleted_user_keys, J.DELETED_USER_KEYS_SQL),
    ("validate_changelog", J.validate_changelog, J.VALIDATE_CHANGELOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


# Small buckets force every key to span many buckets, so the carry of state
# across bucket borders is exercised.
@pytest.mark.parametrize("rows_per_bucket", [7, 200_000])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_and_audit(spark, request, which, rows_per_bucket):
    data_dir = request.getfixturevalue(which)
    assert_same(J.profile_version_history(spark, data_dir, rows_per_bucket=rows_per_bucket),
                data_dir, J.PROFILE_VERSION_HISTORY_SQL)
    assert_same(J.tombstone_audit(spark, data_dir, rows_per_bucket=rows_per_bucket),
                data_dir, J.TOMBSTONE_AUDIT_SQL)
    assert_same(J.profile_churn_by_day(spark, data_dir, rows_per_bucket=rows_per_bucket),
                data_dir, J.PROFILE_CHURN_BY_DAY_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_table_at_time_is_what_time_asof_join_sees(spark, request, which):
    """Looking a purchase's buyer up in the table at the purchase's instant
    gives the version the send-time join by create time attached."""
    data_dir = request.getfixturevalue(which)
    joined = E.enrich_asof_by_time(spark, data_dir, rows_per_bucket=50)
    picks = (joined.select(F.unix_micros("ts").alias("t")).distinct()
             .orderBy("t").collect())
    # Instants spread over the range, including the first and the last.
    chosen = sorted({picks[i * (len(picks) - 1) // 6]["t"] for i in range(7)})
    for t in chosen:
        table = J.user_table_at_time(spark, data_dir, at_micros=t)
        at_t = joined.where(F.unix_micros("ts") == F.lit(t))
        looked_up = (at_t.alias("p").join(table.alias("u"), F.col("p.key") == F.col("u.key"), "left")
                     .select("p.rec_id", F.col("u.profile"), F.col("u.seq")).collect())
        want = {r["rec_id"]: (r["profile"], r["profile_seq"]) for r in at_t.collect()}
        got = {r["rec_id"]: (r["profile"], r["seq"]) for r in looked_up}
        assert got == want
