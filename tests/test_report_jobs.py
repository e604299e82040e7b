import pytest

from changejoin.plans import report_jobs as J
from tests.compare import assert_same, rows_of_spark, rows_of_sql

CASES = [
    ("asof_snapshot_disagreement", J.asof_snapshot_disagreement, J.ASOF_SNAPSHOT_DISAGREEMENT_SQL),
    ("missed_purchase_reasons", J.missed_purchase_reasons, J.MISSED_PURCHASE_REASONS_SQL),
    ("late_profile_backfill", J.late_profile_backfill, J.LATE_PROFILE_BACKFILL_SQL),
    ("send_time_miss_repair", J.send_time_miss_repair, J.SEND_TIME_MISS_REPAIR_SQL),
    ("enrichment_match_summary", J.enrichment_match_summary, J.ENRICHMENT_MATCH_SUMMARY_SQL),
    ("key_variant_report", J.key_variant_report, J.KEY_VARIANT_REPORT_SQL),
    ("asof_miss_reasons", J.asof_miss_reasons, J.ASOF_MISS_REASONS_SQL),
    ("user_purchase_summary", J.user_purchase_summary, J.USER_PURCHASE_SUMMARY_SQL),
    ("hot_key_report", J.hot_key_report, J.HOT_KEY_REPORT_SQL),
    ("changes_per_day", J.changes_per_day, J.CHANGES_PER_DAY_SQL),
    ("live_user_count_by_hour", J.live_user_count_by_hour, J.LIVE_USER_COUNT_BY_HOUR_SQL),
    ("out_of_order_records", J.out_of_order_records, J.OUT_OF_ORDER_RECORDS_SQL),
    ("version_age_at_purchase", J.version_age_at_purchase, J.VERSION_AGE_AT_PURCHASE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_prior_max_with_many_buckets(spark, odd):
    assert_same(J.out_of_order_records(spark, odd, rows_per_bucket=3), odd,
                J.OUT_OF_ORDER_RECORDS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = dict(rows_of_spark(J.approx_distinct_buyers(spark, data_dir)))
    _, exact = rows_of_sql(data_dir, J.APPROX_DISTINCT_BUYERS_SQL)
    exact = dict(exact)
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = dict(rows_of_spark(J.approx_heavy_buyers(spark, data_dir)))
    _, counts = rows_of_sql(data_dir, """
        SELECT key, count(*) FROM purchase_events WHERE key IS NOT NULL GROUP BY key""")
    counts = dict(counts)
    n = sum(counts.values())
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    assert must and must <= got.keys()
    for k, est in got.items():
        assert counts[k] >= 0.005 * n
        assert abs(est - counts[k]) <= 0.1 * counts[k]


def test_heavy_hitters_with_tiny_summaries(spark, odd):
    """With few counters the summaries drop keys; the bounds must still hold."""
    from changejoin.operators.sketches import heavy_hitters
    from changejoin.sources.logs import read_purchases
    from pyspark.sql import functions as F

    p = read_purchases(spark, odd).where(F.col("key").isNotNull()).repartition(16)
    got = dict(rows_of_spark(heavy_hitters(p, "key", 0.01, capacity=400)))
    _, counts = rows_of_sql(odd, """
        SELECT key, count(*) FROM purchase_events WHERE key IS NOT NULL GROUP BY key""")
    counts = dict(counts)
    n = sum(counts.values())
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= got.keys()
    for k, est in got.items():
        assert counts[k] >= 0.005 * n and counts[k] - n / 401 <= est <= counts[k]


@pytest.mark.parametrize("job,sql", [
    (J.changes_per_day, J.CHANGES_PER_DAY_SQL),
    (J.live_user_count_by_hour, J.LIVE_USER_COUNT_BY_HOUR_SQL),
    (J.enrichment_match_summary, J.ENRICHMENT_MATCH_SUMMARY_SQL),
])
def test_day_and_hour_are_utc_in_any_session_zone(spark, sf001, job, sql):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Small buckets cut every key into many pieces, so the backward scan over
# negated seq carries its state across bucket borders.
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_miss_repair_in_small_buckets_extends_backfill(spark, request, which):
    data_dir = request.getfixturevalue(which)
    repair = J.send_time_miss_repair(spark, data_dir, rows_per_bucket=7)
    assert_same(repair, data_dir, J.SEND_TIME_MISS_REPAIR_SQL)
    cols = ["rec_id", "seq", "key", "value", "profile", "profile_seq"]
    before_any = rows_of_spark(repair.where("miss = 'no_profile_yet'").select(*cols))
    assert sorted(before_any) == sorted(rows_of_spark(J.late_profile_backfill(spark, data_dir)))
    kinds = {r["miss"] for r in repair.select("miss").distinct().collect()}
    assert kinds == {"no_profile_yet", "deleted"}


def test_heavy_hitters_read_the_log_once(spark, odd):
    plan = J.approx_heavy_buyers(spark, odd)._jdf.queryExecution().toString()
    assert "MapInPandas" not in plan and "purchase_events" not in plan
