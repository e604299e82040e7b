"""Support jobs on the users' logs: one history for each user, and the undoing of faulty changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.functions.text import left_text
from changejoin.operators import changelog as cl
from changejoin.operators.sequence import asof_version, key_progress
from changejoin.plans.common import ASOF_SQL, DELIVERED_SQL, delivered, delivered_changes, joinable_purchases, order_width
from changejoin.sources import logs
from changejoin.sources.sinks import publish


def user_timeline(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """All that the logs hold on each user as one history in send order: profile
    changes, purchases and the order events that name them.

    `position` counts a user's records from 1; `profile` is the user's profile
    after the record. A user with very many records is scanned in pieces.
    """
    sources = ((logs.CHANGES, "change", "key", "value"), (logs.PURCHASES, "purchase", "key", "value"),
               (logs.ORDER_REFS, "order", "value", "key"))
    records = reduce(DataFrame.unionByName, [
        delivered(spark, data_dir, name).select(
            F.col(user).alias("user_id"), F.lit(source).alias("source"), F.lit(rank).alias("rank"), "rec_id", "seq",
            F.col(text).alias("text"), "log_partition", "log_offset")
        for rank, (name, source, user, text) in enumerate(sources)])
    cut = order_width(spark, data_dir, tuple(s[0] for s in sources), keys={logs.ORDER_REFS: "value"}, **kw)
    # A struct, so that a delete counts as a state too.
    changed = F.when(F.col("source") == "change", F.struct("text"))
    history = key_progress(records, key=F.col("user_id"), time=F.col("seq"), state=changed,
                           tiebreak=[F.col(c) for c in ("rank", "log_partition", "log_offset")], **cut)
    return history.select("user_id", F.col("position").cast("bigint").alias("position"), "source", "rec_id", "seq", "text",
                          F.col("state.text").alias("profile"))


USER_TIMELINE_SQL = "WITH " + DELIVERED_SQL + """,
records AS (
  SELECT key AS user_id, 'change' AS source, 0 AS rank, rec_id, seq, value AS text, log_partition, log_offset FROM dck
  UNION ALL SELECT key, 'purchase', 1, rec_id, seq, value, log_partition, log_offset FROM dp WHERE key IS NOT NULL
  UNION ALL SELECT value, 'order', 2, rec_id, seq, key, log_partition, log_offset FROM dor WHERE value IS NOT NULL),
numbered AS (SELECT *, row_number() OVER w AS position, CAST(sum((source = 'change')::INT) OVER w AS BIGINT) AS changes
             FROM records WINDOW w AS (PARTITION BY user_id ORDER BY seq, rank, log_partition, log_offset ROWS UNBOUNDED PRECEDING))
SELECT user_id, position, source, rec_id, seq, text,
       max(CASE WHEN source = 'change' THEN text END) OVER (PARTITION BY user_id, changes) AS profile
FROM numbered"""


# The faulty import that is undone unless told otherwise: changes sent after the first seq, up to the second.
BAD_AFTER, BAD_THROUGH = 226_746_777_600_000_000, 226_768_896_000_000_000


def undo_bad_changes(spark: SparkSession, data_dir: str, after: int = BAD_AFTER, through: int = BAD_THROUGH,
                     out_dir: str | None = None, **kw) -> DataFrame:
    """Undo the profile changes sent after seq `after`, up to `through`.

    Publishes below `out_dir` what puts things right, and returns it: to the
    user topic the last good profile of each user whose current one is faulty
    (NULL if there was none), and to the left output topic the purchases that
    were enriched with a faulty profile, as they should have been. A purchase
    whose newest change is faulty has its last good one before the import, so
    only records sent since are scanned in order.
    """
    changes, bad = delivered_changes(spark, data_dir), F.col("seq").between(after + 1, through)
    place = F.struct("seq", "log_partition", "log_offset", "rec_id", "value")
    users = changes.groupBy("key").agg(F.max(place).alias("last"), F.max(F.when(~bad, place)).alias("good"))
    restored = (users.where(F.col("last.seq").between(after + 1, through) & ~F.col("last.value").eqNullSafe(F.col("good.value")))
                .select(F.lit(logs.USER_TOPIC).alias("topic"), "last.rec_id", "last.seq", "key", F.col("good.value").alias("value")))

    recent = changes.where(F.col("seq") > after)
    touched = recent.where(bad).select("key").distinct()
    purchases = joinable_purchases(spark, data_dir).where(F.col("seq") > after).join(touched, "key", "left_semi")
    seen = asof_version(purchases, recent.join(touched, "key", "left_semi"), event_key=F.col("key"), change_key=F.col("key"),
                        event_time=F.col("seq"), change_time=F.col("seq"), tiebreak=[F.col("log_partition"), F.col("log_offset")],
                        payload={"value": F.col("value"), "seq": F.col("seq")}, keyed=True,
                        **order_width(spark, data_dir, (logs.CHANGES, logs.PURCHASES), **kw))
    before = cl.table_as_of(changes, after).select("key", "profile")
    corrected = (seen.where(F.col("version.seq") <= through).join(before, "key", "left")
                 .where(~F.col("version.value").eqNullSafe(F.col("profile")))
                 .select(F.lit(logs.LEFT_TOPIC).alias("topic"), "rec_id", "seq", "key", left_text("value", "profile").alias("value")))
    path = out_dir or new_run_dir(spark, "undone_changes")
    publish(restored.unionByName(corrected), path)
    return spark.read.schema("rec_id BIGINT, key STRING, value STRING, topic STRING").parquet(path).select("topic", "rec_id", "key", "value")


UNDO_BAD_CHANGES_SQL = "WITH " + ASOF_SQL + f""",
good AS (SELECT * FROM dck WHERE NOT (seq > {BAD_AFTER} AND seq <= {BAD_THROUGH})),
last_any AS (SELECT * FROM dck QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1),
last_good AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1),
due AS (SELECT p.rec_id, g.value AS gvalue FROM jp p JOIN good g ON g.key = p.key AND g.seq <= p.seq
        QUALIFY row_number() OVER (PARTITION BY p.rec_id ORDER BY g.seq DESC, g.log_partition DESC, g.log_offset DESC) = 1)
SELECT '{logs.USER_TOPIC}' AS topic, a.rec_id, a.key, g.value FROM last_any a LEFT JOIN last_good g USING (key)
WHERE a.seq > {BAD_AFTER} AND a.seq <= {BAD_THROUGH} AND a.value IS DISTINCT FROM g.value
UNION ALL
SELECT '{logs.LEFT_TOPIC}', p.rec_id, p.key, CASE WHEN gvalue IS NOT NULL THEN 'Purchase-leftjoin=' || value || ',UserInfo=[' || gvalue || ']'
                                                  ELSE 'Purchase=' || value || ',UserInfo=null' END
FROM asofv p LEFT JOIN due USING (rec_id) WHERE vvalue IS DISTINCT FROM gvalue"""
