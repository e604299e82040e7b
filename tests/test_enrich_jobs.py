import pytest

from changejoin.plans import enrich_jobs as J
from tests.compare import assert_same

CASES = [
    ("enrich_inner_by_value", J.enrich_inner_by_value, J.ENRICH_INNER_BY_VALUE_SQL, 1),
    ("enrich_left_by_value", J.enrich_left_by_value, J.ENRICH_LEFT_BY_VALUE_SQL, 1),
    ("enrich_left_by_key", J.enrich_left_by_key, J.ENRICH_LEFT_BY_KEY_SQL, 1),
    ("enrich_inner_by_key", J.enrich_inner_by_key, J.ENRICH_INNER_BY_KEY_SQL, 1),
    ("enrich_asof_left", J.enrich_asof_left, J.ENRICH_ASOF_LEFT_SQL, 1),
    ("enrich_asof_inner", J.enrich_asof_inner, J.ENRICH_ASOF_INNER_SQL, 1),
    ("enrich_asof_by_time", J.enrich_asof_by_time, J.ENRICH_ASOF_BY_TIME_SQL, 1),
    ("enrich_orders_asof_by_value", J.enrich_orders_asof_by_value,
     J.ENRICH_ORDERS_ASOF_BY_VALUE_SQL, 1),
    ("enrich_orders_asof_inner_by_value", J.enrich_orders_asof_inner_by_value,
     J.ENRICH_ORDERS_ASOF_INNER_BY_VALUE_SQL, 1),
    ("inner_sink_rows", J.inner_sink_rows, J.INNER_SINK_ROWS_SQL, 0),
    ("inner_sink_rows_orders", J.inner_sink_rows_orders, J.INNER_SINK_ROWS_ORDERS_SQL, 1),
    ("left_sink_rows", J.left_sink_rows, J.LEFT_SINK_ROWS_SQL, 1),
    ("asof_left_sink_rows", J.asof_left_sink_rows, J.ASOF_LEFT_SINK_ROWS_SQL, 1),
    ("enrich_purchases_batch", J.enrich_purchases_batch, J.ENRICH_PURCHASES_BATCH_SQL, 1),
]


@pytest.mark.parametrize("name,job,sql,min_rows", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql, min_rows):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, min_rows=min_rows)


@pytest.mark.parametrize("job,sql", [
    (J.enrich_asof_left, J.ENRICH_ASOF_LEFT_SQL),
    (J.enrich_asof_by_time, J.ENRICH_ASOF_BY_TIME_SQL),
    (J.enrich_orders_asof_by_value, J.ENRICH_ORDERS_ASOF_BY_VALUE_SQL),
])
def test_asof_with_many_buckets(spark, odd, job, sql):
    assert_same(job(spark, odd, rows_per_bucket=5), odd, sql)
