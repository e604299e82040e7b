"""Writing tables and outputs to folders, and reading them back.

Outputs are Parquet folders below the cluster's shared folder. A folder is
written whole or not at all by Spark's commit protocol, so a retried job
that overwrites its own folder leaves exactly one copy of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changejoin.sources.notes import notes, put_note


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (or re-write) a table folder."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write a table, then return it read back from storage.

    Reading back cuts the lineage: later steps start from the stored files,
    not from a re-run of the plan that made them.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by \
        else spark.read.parquet(path).select(*df.columns)


def version_path(base: str, version: int) -> str:
    """Folder of one version of a versioned table."""
    return f"{base}/v={version:06d}"


def current_version(spark: SparkSession, base: str) -> int | None:
    """Number of the current version of the table at `base`, None if it has none."""
    return max((int(n) for n in notes(spark, f"{base}/_versions")), default=None)


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The current version of a versioned table."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no finished version of a table in {base}")
    return spark.read.parquet(version_path(base, version))


def write_version(spark: SparkSession, df: DataFrame, base: str) -> DataFrame:
    """Store `df` as the next version of the table at `base`; return it read back.

    `df` may read the current version. That one stays readable until the new
    one is complete and a note, written last, makes it the current one, so
    readers and a job that is repeated after a crash never see half a table.
    """
    version = current_version(spark, base)
    version = 0 if version is None else version + 1
    stored = write_and_read(spark, df, version_path(base, version))
    put_note(spark, f"{base}/_versions", f"{version:06d}")
    return stored


def broker_records(df: DataFrame, topic_col: str = "topic", key_col: str = "key", order_col: str = "seq") -> DataFrame:
    """Rows as the broker's writer takes them: topic, key, value and, if there are any, headers.

    A key's records of one topic stay in one task, in order, and so reach
    their partition of the topic in order.
    """
    return (df.repartition(topic_col, key_col).sortWithinPartitions(topic_col, key_col, order_col)
            .selectExpr(f"{topic_col} AS topic", f"{key_col} AS key", "value", *(["headers"] if "headers" in df.columns else [])))


def publish(df: DataFrame, path: str, topic_col: str = "topic", key_col: str = "key",
            order_col: str = "seq", fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write keyed records to their topics, keeping each key's records in order.

    Files: one folder per topic; records are range-partitioned on
    (topic, key, order), so a key's records are sorted within a file and
    files follow one another in key order. A hot key simply spans several
    consecutive files instead of one huge one. The write is committed whole,
    so a retried job leaves no second copy.

    Kafka (`fmt="kafka"`, needs the Spark Kafka connector): the broker keeps
    per-key order by partitioning on the key; the producer is asked for
    acknowledgement by all replicas and idempotent delivery, so its own
    retries add no copy, and `path` names the servers.
    """
    if fmt == "kafka":
        (broker_records(df, topic_col, key_col, order_col)
         .write.format("kafka")
         .option("kafka.bootstrap.servers", path)
         .option("kafka.acks", "all")
         .option("kafka.enable.idempotence", "true")
         .options(**(options or {}))
         .save())
        return
    (df.repartitionByRange(topic_col, key_col, order_col)
     .sortWithinPartitions(topic_col, key_col, order_col)
     .write.mode("overwrite").partitionBy(topic_col).parquet(path))
