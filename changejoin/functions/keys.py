"""Key expressions: the lookup key of an event and key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as padding around a key: space, tab, CR and LF.
PAD_CLASS = "[ \\t\\r\\n]"


def lookup_key(by: str) -> Column:
    """The table key an event looks up: its own key or its value, unchanged."""
    if by not in ("key", "value"):
        raise ValueError("by must be 'key' or 'value'")
    return F.col(by)


def is_padded(key) -> Column:
    """True when the key starts or ends with a space, tab, CR or LF."""
    k = F.col(key) if isinstance(key, str) else key
    return k.rlike(f"^{PAD_CLASS}|{PAD_CLASS}\\z")


def norm_key(key) -> Column:
    """Key with surrounding padding removed, then lower-cased.

    Exact matching treats keys that differ only in this way as different
    users; the normalised form groups them for reports.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.lower(F.regexp_replace(k, f"^{PAD_CLASS}+|{PAD_CLASS}+\\z", ""))
