"""Rendering of enriched events as the two output texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed parts of the output texts: a hit of the inner join, a hit of the left
# join, and a miss of the left join (another prefix and no brackets).
INNER_PREFIX = "Purchase-innerjoin="
LEFT_PREFIX = "Purchase-leftjoin="
MISS_PREFIX = "Purchase="
INFO_OPEN = ",UserInfo=["
INFO_CLOSE = "]"
MISS_SUFFIX = ",UserInfo=null"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inner_text(event_value, profile) -> Column:
    """`Purchase-innerjoin=<event>,UserInfo=[<profile>]`."""
    return F.concat(F.lit(INNER_PREFIX), _col(event_value), F.lit(INFO_OPEN),
                    _col(profile), F.lit(INFO_CLOSE))


def left_text(event_value, profile, matched=None) -> Column:
    """The left-join text: a hit shows the profile in brackets, a miss says null.

    `matched` defaults to `profile IS NOT NULL`; an empty profile is a hit and
    renders as `UserInfo=[]`.
    """
    hit = _col(profile).isNotNull() if matched is None else _col(matched)
    return (F.when(hit, F.concat(F.lit(LEFT_PREFIX), _col(event_value), F.lit(INFO_OPEN),
                                 _col(profile), F.lit(INFO_CLOSE)))
            .otherwise(F.concat(F.lit(MISS_PREFIX), _col(event_value), F.lit(MISS_SUFFIX))))


def parse_text(value) -> Column:
    """Take a rendered output text apart again: purchase, profile and matched.

    In a hit the purchase ends before the first opening of the profile's
    brackets and the profile is everything up to the final bracket; in a miss
    the purchase ends before the final part that says so. Both may hold any
    characters, brackets and line breaks included, and aren't trimmed. All
    three fields are NULL for NULL and for a text in none of the forms.
    """
    v = _col(value)
    opened = F.instr(v, INFO_OPEN)
    start = F.when(v.startswith(INNER_PREFIX), len(INNER_PREFIX)).when(v.startswith(LEFT_PREFIX), len(LEFT_PREFIX))
    hit = start.isNotNull() & (opened > 0) & v.endswith(INFO_CLOSE)
    miss = v.startswith(MISS_PREFIX) & v.endswith(MISS_SUFFIX)
    hit_end = opened + len(INFO_OPEN)
    return F.struct(
        F.when(hit, v.substr(start + 1, opened - start - 1))
        .when(miss, v.substr(F.lit(len(MISS_PREFIX) + 1), F.length(v) - len(MISS_PREFIX) - len(MISS_SUFFIX)))
        .alias("purchase"),
        F.when(hit, v.substr(hit_end, F.length(v) - len(INFO_CLOSE) - hit_end + 1)).alias("profile"),
        F.when(hit, True).when(miss, False).alias("matched"))
