"""Landing of raw broker records: decode, read ids from headers, validate.

A broker record carries UTF-8 bytes for key and value, its topic, partition,
offset and time, and headers. The producer's record id and send order travel
in the headers 'rec-id' (8-byte big-endian) and 'seq' (ASCII decimal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changejoin.functions.codec import (REC_ID_HEADER, SEQ_HEADER, ascii_decimal_to_long,
                                        be_bytes_to_long, decode_utf8, encode_utf8, first_header,
                                        is_bad_utf8, record_headers)
from changejoin.sources.logs import PURCHASE_TOPIC, USER_TOPIC

RECORD_ID = ["topic", "log_partition", "log_offset"]
LANDED = ["topic", "log_partition", "log_offset", "record_ts", "key", "value", "rec_id", "seq",
          "problem"]


def decode_records(wire: DataFrame) -> DataFrame:
    """Decode key and value bytes, flagging invalid UTF-8; every row kept."""
    return wire.select("topic", "log_partition", "log_offset", "record_ts",
                       decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
                       is_bad_utf8("key").alias("bad_key"), is_bad_utf8("value").alias("bad_value"))


def land_records(wire: DataFrame, topics: tuple[str, ...] = (USER_TOPIC, PURCHASE_TOPIC)) -> DataFrame:
    """One row per broker record with decoded fields, ids and its first problem.

    Re-read copies of a record (same topic, partition and offset) are equal
    in every column, so any one stands for all; the de-duplication is a
    partial aggregate. problem is 'unknown_topic', 'invalid_utf8',
    'missing_id' or 'null_key', in that order, or NULL for a landed record.
    """
    once = wire.dropDuplicates(RECORD_ID)
    rec_id = be_bytes_to_long(first_header("headers", REC_ID_HEADER))
    seq = ascii_decimal_to_long(first_header("headers", SEQ_HEADER))
    d = once.select("topic", "log_partition", "log_offset", "record_ts",
                    decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
                    rec_id.alias("rec_id"), seq.alias("seq"),
                    (is_bad_utf8("key") | is_bad_utf8("value")).alias("_bad"),
                    F.col("key").isNull().alias("_no_key"))
    problem = (F.when(~F.col("topic").isin(*topics) | F.col("topic").isNull(), F.lit("unknown_topic"))
               .when(F.col("_bad"), F.lit("invalid_utf8"))
               .when(F.col("rec_id").isNull() | F.col("seq").isNull(), F.lit("missing_id"))
               .when(F.col("_no_key"), F.lit("null_key")))
    return d.withColumn("problem", problem).select(LANDED)


def as_wire(df: DataFrame) -> DataFrame:
    """Rows (topic, rec_id, seq, key, value) as broker records: topic, rec_id,
    seq, key and value bytes, and the two id headers in order. Landing them
    gives the rows back."""
    return df.select("topic", "rec_id", "seq",
                     encode_utf8("key").alias("key"), encode_utf8("value").alias("value"),
                     record_headers("rec_id", "seq").alias("headers"))


def as_log(landed: DataFrame, topic: str) -> DataFrame:
    """Landed records of one topic, without problems, in the log layout
    (record time as `ts`), so every log job can read them; works on streams."""
    return (landed.where((F.col("topic") == F.lit(topic)) & F.col("problem").isNull())
            .select("rec_id", "seq", F.col("record_ts").alias("ts"), "log_partition",
                    "log_offset", "key", "value"))
