"""Stored tables that are kept by upserts, and after a crash in the middle of a write."""

import os
import shutil

import numpy as np
import pytest

from changejoin.sources.upserts import UpsertTable

SCHEMA = "key STRING, seq BIGINT, value STRING"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _table(df):
    return {r.key: (r.seq, r.value) for r in df.collect()}


def test_table_equals_a_dictionary_after_every_upsert(spark, tmp_path):
    rng, known, states = np.random.default_rng(1), {}, []
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "key", ("seq",), parts=4)
    history = UpsertTable(spark, f"{tmp_path}/all", SCHEMA, "key", ("seq",), parts=4, history=True)
    rows_in = 0
    for version in range(9):
        # Keys repeat within an upsert and across them, and some changes come late.
        rows = [(f"k{rng.integers(0, 60)}", int(version * 100 + i - rng.integers(0, 2) * 150), None if i % 7 == 0 else f"v{version}.{i}")
                for i in range(90 if version == 0 else 12)]
        rows = list({r[1]: r for r in rows if r[1] not in {s for s, _ in known.values()}}.values())
        for key, seq, value in rows:
            known[key] = max(known.get(key, (-1000, "")), (seq, value or ""), key=lambda x: x[0])
        table.upsert(_rows(spark, rows + [(None, 1, "x")]), version)
        history.upsert(_rows(spark, rows), version)
        rows_in += len(rows)
        states.append(dict(known))
    for version, state in enumerate(states):
        assert {k: (s, v or "") for k, (s, v) in _table(table.read(version)).items()} == state
    assert table.read().count() == len(known) and history.read().count() == rows_in
    most = max(len(x) for x in table._layers(None).values())
    assert most <= 5  # folding keeps few layers


def test_upserts_of_distinct_keys_equal_others(spark, tmp_path):
    tables = [UpsertTable(spark, f"{tmp_path}/{i}", SCHEMA, "key", ("seq",), parts=4) for i in range(2)]
    for version, (first, n) in enumerate([(0, 60), (50, 40), (10, 3), (12, 1), (200, 0), (0, 90)]):
        rows = [(f"k{i}", version * 100 - 150 * (i % 5 == 0), f"v{version}.{i}") for i in range(first, first + n)] + [(None, 1, "x")]
        for i, table in enumerate(tables):
            table.upsert(_rows(spark, rows), version, distinct=i == 1)
        assert _table(tables[0].read()) == _table(tables[1].read())
        assert tables[0]._layers(None) == tables[1]._layers(None)


def test_an_upsert_writes_only_parts_that_it_touches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "key", ("seq",), parts=8)
    table.upsert(_rows(spark, [(f"k{i}", i, "x") for i in range(200)]), 0)
    table.upsert(_rows(spark, [("k1", 900, "y")]), 1)
    written = [d for d in os.listdir(tmp_path) if d >= f"layer={1:019d}"]
    assert [len([p for p in os.listdir(tmp_path / d) if p.startswith("part=")]) for d in written] == [1]


@pytest.mark.parametrize("other_partitions", ["3", "20"])
def test_reopened_table_keeps_its_number_of_parts(spark, tmp_path, other_partitions):
    UpsertTable(spark, str(tmp_path), SCHEMA, "key", ("seq",), parts=5).upsert(_rows(spark, [(f"k{i}", i, "x") for i in range(50)]), 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", other_partitions)
    try:
        UpsertTable(spark, str(tmp_path), SCHEMA, "key", ("seq",)).upsert(_rows(spark, [(f"k{i}", i + 100, "y") for i in range(50)]), 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _table(UpsertTable(spark, str(tmp_path), SCHEMA, "key", ("seq",)).read()) == {f"k{i}": (i + 100, "y") for i in range(50)}


def test_half_written_upserts_are_never_read(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "key", ("seq",), parts=2)
    for version in range(2):
        table.upsert(_rows(spark, [(f"k{i}", version * 100 + i, f"v{version}") for i in range(version * 40, version * 40 + 40)]), version)
    # An upsert that was cut short: some of its rows are there, its note isn't.
    first, cut = (f"{tmp_path}/layer={v:019d}" for v in (0, 2))
    os.makedirs(f"{cut}/part=0")
    part = next(f for f in os.listdir(f"{first}/part=0") if f.endswith(".parquet"))
    shutil.copy(f"{first}/part=0/{part}", f"{cut}/part=0/{part}")
    assert table.read().count() == 80
    table.upsert(_rows(spark, [("new", 1, "x")]), 2)
    assert table.read().count() == 81
    # Repeating a finished one, as after a crash just behind it, changes nothing.
    table.upsert(_rows(spark, [("other", 1, "x")]), 2)
    assert table.read().count() == 81
