"""Shards, the digest index and archives. All rows are made up for the tests."""

import base64
import hashlib
import re

from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.llm import digest_index, kd_shards, warc_bundles

TEXTS = [None, "", "a  b", "a b", "a\tb ", "a b ", "long " * 900, "long " * 900] + [f"text {i} " * (i % 17) for i in range(400)]


def test_shards_are_whole_and_even(spark):
    docs = spark.createDataFrame([(i, t, f"s{i % 3}", None if i % 7 else "en", i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, lang string, size int")
    rows = kd_shards.kd_shards(spark, docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    by = {s: [r for r in rows if r.shard == s] for s in range(8)}
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by.values())
    load = [sum(r["size"] for r in part) for part in by.values()]
    assert max(load) - min(load) <= 2 * max(r["size"] for r in rows)
    assert kd_shards.kd_shards(spark, docs.limit(0), 8).count() == 0


def test_digest_index_across_batches(spark):
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "digest-test"), buckets=4)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    first, second = docs.where("doc_id < 100"), docs.where("doc_id >= 100")
    keep = {}
    for i, t in enumerate(TEXTS):
        keep.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), i)
    for batch in (first, second, second):  # adding a batch again changes nothing
        for r in index.add(batch).collect():
            text = re.sub(r"[\x20\x09-\x0D]+", " ", TEXTS[r.doc_id] or "")
            assert r.keep_id == keep[text] and r.kept == (r.doc_id == r.keep_id)
            assert bytes(r.digest) == hashlib.sha256(text.encode()).digest()
    assert index.rows().count() == len(keep) and index.add(docs.limit(0)).count() == 0


def test_digest_index_opened_again(spark):
    """Another number of shuffle partitions neither lets known texts in again nor moves the index."""
    path, docs = new_run_dir(spark, "digest-test"), spark.range(1000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, first in (("4", True), ("6", False), ("3", False)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            index = digest_index.DigestIndex(spark, path)
            rows = index.add(docs.withColumn("doc_id", F.col("doc_id") + (0 if first else 5000))).collect()
            assert len(rows) == 1000 and all(r.kept == first for r in rows) and index.buckets == 4
            assert index.rows().count() == 1000
        groups = index.rows().withColumn("group_size", F.lit(1))
        with index._bucketed() as table:
            plan = index._decisions(groups, table)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
        assert not [t for t in spark.catalog.listTables() if t.name.startswith("digest_index")]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(i, f"http://e.example/{i} x\n" if i % 5 else None, t) for i, t in enumerate(TEXTS)],
                                  "page_id long, url string, html string")
    path = new_run_dir(spark, "archive-test")
    warc_bundles.write_archives(pages, path, frame_bytes=3000, bundle_bytes=2000)
    rows = warc_bundles.read_archives(spark, path).collect()
    files = {f.path: f.content for f in spark.read.format("binaryFile").load(path).collect()}
    first = {}
    for i, t in enumerate(TEXTS):
        first.setdefault(t or "", i)
    assert sorted(int(r.page_id) for r in rows) == list(range(len(TEXTS))) and len(files) > 1
    for r in rows:
        text = TEXTS[int(r.page_id)] or ""
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert r.payload_bytes == len(text.encode())
        stands = first[text] == int(r.page_id)
        assert (r.record_type, r.refers_to) == (("response", None) if stands else ("revisit", str(first[text])))
        record = warc_bundles.read_record(bytes(files[r.bundle]), r.frame_offset, r.frame_bytes, r.record_offset, r.record_bytes)
        assert f"<urn:x-page:{r.page_id}>".encode() in record and (not stands or text.encode() in record)
    empty = new_run_dir(spark, "archive-test")
    warc_bundles.write_archives(pages.limit(0).withColumn("size", F.lit(1)), empty)
    assert warc_bundles.read_archives(spark, empty).count() == 0
