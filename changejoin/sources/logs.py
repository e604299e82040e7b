"""Explicit schemas and readers for the input logs.

Every log shares one layout: a producer record id, a send-order number on a
clock shared by all logs, the create time, the broker partition and offset,
and a string key and value. `profile_changes` is a changelog (NULL value =
delete), `purchase_events` and `order_refs` are event streams, and
`wire_records` holds undecoded broker records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

WIRE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])

# The output topics of the enrichment job as stored records: `sink` names the output.
OUTPUT_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("sink", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
OUTPUT_ID = ["sink", "log_partition", "log_offset"]

CHANGES = "profile_changes"
PURCHASES = "purchase_events"
ORDER_REFS = "order_refs"
WIRE = "wire_records"
OUTPUT = "stored_output"

# Topic names of the two inputs on the broker.
USER_TOPIC = "user-table"
PURCHASE_TOPIC = "user-purchases"
# And of the two outputs.
INNER_TOPIC = "user-purchases-enriched-inner-join"
LEFT_TOPIC = "user-purchases-enriched-left-join"
ENRICHED_ORDERS_TOPIC = "orders-enriched"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log table with its explicit schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, name))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, CHANGES)


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, PURCHASES)


def read_order_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, ORDER_REFS)


def read_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(WIRE_SCHEMA).parquet(table_path(data_dir, WIRE))


def read_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored output records, each once: equal positions are copies of one record."""
    return (spark.read.schema(OUTPUT_SCHEMA).parquet(table_path(data_dir, OUTPUT))
            .dropDuplicates(OUTPUT_ID))


def read_stream(spark: SparkSession, folder: str, name: str | None = None,
                schema: T.StructType = LOG_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as an unbounded stream.

    The file source starts from the earliest file and its checkpoint records
    which files were consumed, so a restart resumes after them. `name`
    restricts the stream to what is named `<name>.parquet` or
    `<name>-*.parquet` in the folder, single files and folders of part files
    alike, which lets one folder hold several logs.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name}{{,-*}}.parquet" if name else folder)


def read_broker_stream(spark: SparkSession, servers: str, topics: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Read broker topics as a stream of raw records in the wire layout.

    Needs the Spark Kafka connector on the classpath. The columns match
    `WIRE_SCHEMA`, so the landing job works on either source.
    """
    from pyspark.sql import functions as F

    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .option("includeHeaders", "true")
           .load())
    return raw.select(
        "key", "value", "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("timestampType").alias("ts_type"),
        F.coalesce(F.col("headers"), F.array().cast(HEADER_TYPE)).alias("headers"))
