"""UTF-8 and header codecs between broker bytes and typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header names of broker records: the producer record id as an 8-byte
# big-endian two's complement integer, and the send order as ASCII decimal.
REC_ID_HEADER = "rec-id"
SEQ_HEADER = "seq"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(b) -> Column:
    """Bytes to string; each maximal invalid subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def is_bad_utf8(b) -> Column:
    """True when the bytes are not valid UTF-8; false for NULL."""
    c = _col(b)
    return F.when(c.isNull(), F.lit(False)).otherwise(~F.is_valid_utf8(c.cast("string")))


def encode_utf8(s) -> Column:
    """String to its UTF-8 bytes; NULL stays NULL and '' gives empty bytes."""
    return _col(s).cast("binary")


def first_header(headers, name: str) -> Column:
    """Value of the first header called `name`, or NULL."""
    return F.try_element_at(F.filter(_col(headers), lambda h: h["key"] == F.lit(name)), F.lit(1))["value"]


def be_bytes_to_long(b) -> Column:
    """8-byte big-endian two's complement to BIGINT; NULL for any other length."""
    c = _col(b)
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


def long_to_be_bytes(n) -> Column:
    """BIGINT to 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("bigint")), 16, "0"))


def ascii_decimal_to_long(b) -> Column:
    """ASCII decimal bytes (an optional '-' and digits) to BIGINT, else NULL."""
    s = _col(b).cast("string")
    return F.when(s.rlike("^-?[0-9]+\\z"), s.try_cast("bigint"))


def long_to_ascii_decimal(n) -> Column:
    """BIGINT to ASCII decimal bytes, '-' only for negatives."""
    return _col(n).cast("string").cast("binary")


def record_headers(rec_id, seq) -> Column:
    """The two id headers of a published record, in order: rec-id, then seq."""
    return F.array(
        F.struct(F.lit(REC_ID_HEADER).alias("key"), long_to_be_bytes(rec_id).alias("value")),
        F.struct(F.lit(SEQ_HEADER).alias("key"), long_to_ascii_decimal(seq).alias("value")),
    )
