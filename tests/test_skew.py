"""A key holding a third of all rows is cut into bounded pieces, exactly.

The logs are generated for the test: one hot key, many cold keys, changes
and events interleaved on one seq clock.
"""

from pyspark.sql import functions as F

from changejoin.operators.enrich import enrich_asof
from changejoin.operators import sequence
from changejoin.operators.sequence import bucket_plan, heavy_keys, with_bucket
from tests.compare import rows_of_spark


def _logs(spark, n):
    base = spark.range(n).select(
        F.col("id").alias("rec_id"), (F.col("id") * 7).alias("seq"),
        F.current_timestamp().alias("ts"), (F.col("id") % 4).cast("int").alias("log_partition"),
        F.col("id").alias("log_offset"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"),
        F.when(F.col("id") % 11 == 0, F.lit(None).cast("string"))
         .otherwise(F.concat(F.lit("v"), F.col("id").cast("string"))).alias("value"))
    changes = base.where(F.col("id") % 5 == 0)
    events = base.where((F.col("id") % 5 != 0) & F.col("value").isNotNull())
    return changes, events


def test_hot_key_is_split_and_result_is_exact(spark):
    n, per_bucket = 120_000, 4_000
    changes, events = _logs(spark, n)
    width, buckets = bucket_plan(changes.unionByName(events).select(F.col("seq").alias("_t")),
                                 "_t", per_bucket)
    assert buckets >= 20
    pieces = (with_bucket(events.select("key", F.col("seq").alias("_t")), width)
              .groupBy("key", "_b").count())
    biggest = pieces.agg(F.max("count")).first()[0]
    hot_rows = events.where(F.col("key") == "hot").count()
    assert hot_rows > n // 5 and biggest <= per_bucket
    split = enrich_asof(events, changes, "key", "left", keyed=True, width=width, buckets=buckets)
    whole = enrich_asof(events, changes, "key", "left", keyed=True, width=n * 10, buckets=1)
    cols = ["rec_id", "profile", "profile_seq"]
    assert sorted(rows_of_spark(split.select(cols))) == sorted(rows_of_spark(whole.select(cols)))
    hot_hits = split.where((F.col("key") == "hot") & F.col("profile_seq").isNotNull()).count()
    assert hot_hits > 0


def test_only_the_hot_key_is_cut(spark, monkeypatch):
    """Cold keys have no bucket and so no summary row; with too many heavy keys all are cut."""
    changes, events = _logs(spark, 60_000)
    rows = changes.unionByName(events).select(F.col("key").alias("_k"), F.col("seq").alias("_t"))
    width, buckets = bucket_plan(rows, "_t", 4_000)
    heavy = heavy_keys(rows, "_k", 4_000)
    assert [r[0] for r in heavy.collect()] == ["hot"]
    cut = sequence._cut(rows, width, heavy).where("_b IS NOT NULL").select("_k", "_b").distinct()
    assert {r[0] for r in cut.collect()} == {"hot"} and buckets - 1 <= cut.count() <= 2 * buckets
    cols = ["rec_id", "profile", "profile_seq"]
    found = [sorted(rows_of_spark(enrich_asof(events, changes, "key", "left", keyed=True, width=w, buckets=b, heavy=h).select(cols)))
             for w, b, h in ((width, buckets, heavy), (width, 1, None))]
    assert found[0] == found[1]
    monkeypatch.setattr(sequence, "MOST_HEAVY_KEYS", 5)
    assert heavy_keys(rows, "_k", 3) is None


def test_a_burst_of_one_key_is_cut_finer(spark):
    """A third of the rows belong to one key and fall in the last eighth of
    the seq range; the width shrinks so its pieces stay near the target."""
    n, per_bucket = 120_000, 4_000
    base = spark.range(n).select(
        F.col("id").alias("rec_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7 * n) + F.col("id"))
         .otherwise(F.col("id") * 7).alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"))
    t = base.select(F.col("seq").alias("_t"))

    def biggest(width):
        return (with_bucket(base.select("key", F.col("seq").alias("_t")), width)
                .groupBy("key", "_b").count().agg(F.max("count")).first()[0])

    even_width, _ = bucket_plan(t, "_t", per_bucket, refine=0)
    width, buckets = bucket_plan(t, "_t", per_bucket)
    assert buckets >= 20
    assert biggest(even_width) > 2 * per_bucket
    assert width < even_width and biggest(width) <= 2 * per_bucket
