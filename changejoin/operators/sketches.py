"""Approximate counting in one pass: distinct counts and heavy hitters."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changejoin.config import new_run_dir
from changejoin.sources.sinks import write_and_read


def approx_distinct(df: DataFrame, col: str, group: str | None = None,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct `col` values, per `group` and overall.

    The overall row has `group` NULL (a rollup). Registers merge map-side, so
    only small sketches are shuffled. `rsd` is the relative standard error.
    """
    est = F.approx_count_distinct(col, rsd).cast("double").alias("estimate")
    if group is None:
        return df.agg(est)
    return df.rollup(group).agg(est)


def _misra_gries(capacity: int, key: str):
    """Per-partition Misra-Gries summary of `key` with `capacity` counters.

    Exact counts of each Arrow batch are added to the running counters; when
    more than `capacity` keys are held, the (capacity+1)-th largest count is
    subtracted from all and non-positive counters dropped. Each count is then
    an under-estimate by at most (rows of the partition) / (capacity + 1).
    The partition's row count travels as a row with a NULL key.
    """
    def summarize(batches):
        acc = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf[key].dropna()
            total += len(keys)
            acc = acc.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(acc) > capacity:
                cut = acc.nlargest(capacity + 1).iloc[-1]
                acc = acc[acc > cut] - cut
        out = pd.DataFrame({"key": acc.index.astype(object), "n": acc.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"key": [None], "n": [total]})], ignore_index=True)
    return summarize


def heavy_hitters(df: DataFrame, key: str, share: float, capacity: int | None = None) -> DataFrame:
    """Keys holding at least `share` of the non-null rows, with estimated counts.

    One pass over the data builds a mergeable Misra-Gries summary per
    partition; the summaries are summed by key and stored, as both the counts
    and their total are read from them. Estimates are lower bounds,
    short by at most N / (capacity + 1) in total, so reporting keys whose
    estimate reaches 3/4 of `share` lists every key at `share` or more and
    no key under half of it, as long as there are four counters for each key
    that could reach `share`; that many is the default. Columns: key, estimate
    (DOUBLE).
    """
    capacity = capacity or max(4000, math.ceil(4 / share))
    schema = T.StructType([T.StructField("key", T.StringType()),
                           T.StructField("n", T.LongType())])
    summaries = df.select(F.col(key).alias("key")).mapInPandas(
        _misra_gries(capacity, "key"), schema)
    merged = write_and_read(df.sparkSession, summaries.groupBy("key").agg(F.sum("n").alias("n")),
                            new_run_dir(df.sparkSession, "heavy-hitters"))
    total: Column = merged.where(F.col("key").isNull()).select("n").scalar()
    return (merged.where(F.col("key").isNotNull() & (F.col("n") >= total * F.lit(share * 0.75)))
            .select("key", F.col("n").cast("double").alias("estimate")))
