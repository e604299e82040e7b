"""Shared inputs of the jobs: delivered logs and data-derived parameters.

Also the SQL building blocks of the jobs' reference queries, which state
the same results in plain SQL over the stored tables (views named after the
tables) and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.operators.delivery import first_delivery
from changejoin.operators.sequence import (DEFAULT_ROWS_PER_BUCKET, as_long, bucket_plan,
                                           heavy_keys)
from changejoin.sources import logs


def delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A log with one row per producer record (its first copy)."""
    return first_delivery(logs.read_log(spark, data_dir, name))


def delivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered changes with a key; NULL-key changes touch no table."""
    return delivered(spark, data_dir, logs.CHANGES).where(F.col("key").isNotNull())


def joinable_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered purchases with a non-null key and value."""
    return delivered(spark, data_dir, logs.PURCHASES).where(
        F.col("key").isNotNull() & F.col("value").isNotNull())


def order_width(spark: SparkSession, data_dir: str, names: tuple[str, ...], col: str = "seq",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, width: int | None = None,
                keys: dict[str, str] | None = None, **_) -> dict:
    """Bucket width for per-key ordered scans over the logs `names`, sized from
    a one-column scan of the stored tables (no shuffle), and the keys heavy
    enough to be cut. `keys` names the key column of logs whose key isn't
    `key`. Returns the keyword arguments for the scan operators."""
    if width is not None:
        return {"width": width}
    kind = "timestamp" if col == "ts" else "long"
    parts = [logs.read_log(spark, data_dir, n).select(as_long(F.col(col), kind).alias("_t"))
             for n in names]
    width, buckets = bucket_plan(reduce(DataFrame.union, parts), "_t", rows_per_bucket)
    if buckets == 1:
        return {"width": width, "buckets": 1}
    scans = [logs.read_log(spark, data_dir, n).select(F.col((keys or {}).get(n, "key")).alias("_k")) for n in names]
    return {"width": width, "buckets": buckets,
            "heavy": heavy_keys(reduce(DataFrame.union, scans), "_k", rows_per_bucket)}


def seq_point(df: DataFrame, num: int, den: int, col: str = "seq") -> int:
    """The point num/den of the way through the range of `col`, as an integer.

    One aggregate job; used to pick cut points of the changelog from the data
    itself, so a job's work scales with the table it reads.
    """
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if r["lo"] is None:
        return 0
    return r["lo"] + (r["hi"] - r["lo"]) * num // den


def ts_point(df: DataFrame, num: int, den: int, col: str = "ts") -> int | None:
    """The instant num/den of the way through the range of the timestamp
    `col`, in microseconds since the epoch; one aggregate job, None for an
    empty table."""
    micros = F.unix_micros(F.col(col))
    r = df.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    if r["lo"] is None:
        return None
    return r["lo"] + (r["hi"] - r["lo"]) * num // den


def seq_point_sql(num: int, den: int, table: str = "profile_changes", col: str = "seq") -> str:
    return f"(SELECT min({col}) + (max({col}) - min({col})) * {num} // {den} FROM {table})"


# Reference SQL building blocks (DuckDB dialect). `dc`, `dp`, `dor`: delivered
# changes (with a key), purchases and order events; `live`: the live table
# over all keyed changes; `dlive`: the live table over delivered changes.
DELIVERED_SQL = """
dc AS (SELECT * FROM profile_changes
       QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY seq, log_partition, log_offset) = 1),
dck AS (SELECT * FROM dc WHERE key IS NOT NULL),
dp AS (SELECT * FROM purchase_events
       QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY seq, log_partition, log_offset) = 1),
dor AS (SELECT * FROM order_refs
       QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY seq, log_partition, log_offset) = 1),
lastc AS (SELECT key, value, seq FROM profile_changes WHERE key IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY key
                  ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1),
live AS (SELECT key, value AS profile, seq FROM lastc WHERE value IS NOT NULL),
dlastc AS (SELECT key, value, seq FROM dck
           QUALIFY row_number() OVER (PARTITION BY key
                   ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1),
dlive AS (SELECT key, value AS profile, seq FROM dlastc WHERE value IS NOT NULL)
"""

# As-of version of each joinable delivered purchase: the last delivered change
# of the same key at or before its seq (vexists, vvalue, vseq).
ASOF_SQL = DELIVERED_SQL + """,
jp AS (SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL),
ver AS (SELECT p.rec_id, c.value AS vvalue, c.seq AS vseq FROM jp p JOIN dck c
          ON c.key = p.key AND c.seq <= p.seq
        QUALIFY row_number() OVER (PARTITION BY p.rec_id
                ORDER BY c.seq DESC, c.log_partition DESC, c.log_offset DESC) = 1),
asofv AS (SELECT jp.*, ver.rec_id IS NOT NULL AS vexists, ver.vvalue, ver.vseq
         FROM jp LEFT JOIN ver USING (rec_id))
"""
