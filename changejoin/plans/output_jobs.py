"""Jobs on the stored outputs of enrichment: refresh, audit, erase, consume; and gaps in the logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.functions.text import left_text, parse_text
from changejoin.operators import changelog as cl
from changejoin.operators import outputs
from changejoin.operators.delivery import first_delivery
from changejoin.operators.enrich import enrich
from changejoin.plans.common import DELIVERED_SQL, delivered, delivered_changes
from changejoin.plans.enrich_jobs import ENRICH_PURCHASES_BATCH_SQL, render_outputs
from changejoin.sources import logs
from changejoin.sources.sinks import write_and_read, write_version
from changejoin.sources.upserts import UpsertTable

# Send order at which the first stored output is taken, unless told otherwise: late in the third week.
FIRST_CUT = 226_779_955_200_000_000

STORED_LEFT = "rec_id BIGINT, key STRING, purchase STRING, value STRING, through BIGINT"


def stored_left_output(spark: SparkSession, out_dir: str) -> UpsertTable:
    """The left output that `refresh_enriched_table` keeps. Purchases that can't be joined
    are in it with a NULL value, so that a retry of one isn't taken for a new purchase."""
    return UpsertTable(spark, f"{out_dir}/left", STORED_LEFT, "rec_id", ("through",))


def refresh_enriched_table(spark: SparkSession, data_dir: str, cut: int = FIRST_CUT, out_dir: str | None = None) -> DataFrame:
    """Bring the stored left output up to date with new purchases and changed profiles.

    The table at `out_dir` remembers the seq it is complete to; a new one is
    first filled up to `cut`. From the purchase log only records sent since
    are read. Purchases of buyers whose profile changed come from the stored
    table itself. Only those and the new ones are written, and returned: rec_id, action
    ('insert' or 'update'), key and value.
    """
    base = out_dir or new_run_dir(spark, "refreshed_output")
    table, changes = stored_left_output(spark, base), delivered_changes(spark, data_dir)
    purchases = logs.read_purchases(spark, data_dir).drop("ts")
    joinable = F.col("key").isNotNull() & F.col("value").isNotNull()
    unjoined = ["rec_id", "key", F.col("value").alias("purchase"), F.lit(None).cast("string").alias("value")]
    if not table.versions():
        first = first_delivery(purchases.where(F.col("seq") <= cut))
        filled = enrich(first.where(joinable).withColumnRenamed("value", "purchase"), cl.table_as_of(changes, cut), "key", "left").select(
            "rec_id", "key", "purchase", left_text("purchase", "profile").alias("value"))
        table.upsert(filled.union(first.where(~joinable).select(unjoined)).withColumn("through", F.lit(cut)), cut, distinct=True)
    cut = table.versions()[-1]
    newest = max(log.agg(F.max("seq")).first()[0] or cut for log in (purchases, logs.read_changes(spark, data_dir)))
    stored = table.read()
    fresh = write_and_read(spark, first_delivery(purchases.where(F.col("seq") > cut)).join(stored.select("rec_id"), "rec_id", "left_anti"),
                           f"{base}/new-purchases/after={cut}")
    found = outputs.output_changes(stored.where("value IS NOT NULL").select("rec_id", "key", "purchase"), fresh.where(joinable), changes, cut)
    found = write_and_read(spark, found, f"{base}/changes/after={cut}")
    table.upsert(found.drop("action").union(fresh.where(~joinable).select(unjoined)).withColumn("through", F.lit(newest)), newest, distinct=True)
    return found.drop("purchase")


REFRESH_ENRICHED_TABLE_SQL = "WITH " + DELIVERED_SQL + f""",
jp AS (SELECT * FROM dp WHERE key IS NOT NULL AND value IS NOT NULL),
before AS (SELECT key, value AS profile FROM dck WHERE seq <= {FIRST_CUT}
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, log_partition DESC, log_offset DESC) = 1),
texts AS (SELECT jp.rec_id, jp.key, jp.seq,
  CASE WHEN b.profile IS NOT NULL THEN 'Purchase-leftjoin=' || jp.value || ',UserInfo=[' || b.profile || ']'
       ELSE 'Purchase=' || jp.value || ',UserInfo=null' END AS old,
  CASE WHEN n.profile IS NOT NULL THEN 'Purchase-leftjoin=' || jp.value || ',UserInfo=[' || n.profile || ']'
       ELSE 'Purchase=' || jp.value || ',UserInfo=null' END AS value
  FROM jp LEFT JOIN before b USING (key) LEFT JOIN dlive n USING (key))
SELECT rec_id, CASE WHEN seq > {FIRST_CUT} THEN 'insert' ELSE 'update' END AS action, key, value
FROM texts WHERE seq > {FIRST_CUT} OR old <> value"""


def sink_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the stored outputs repeat, lack, shouldn't hold or render
    differently from a fresh run over the same logs."""
    fresh = render_outputs(delivered(spark, data_dir, logs.PURCHASES), cl.live_table(delivered_changes(spark, data_dir)))
    return outputs.audit_output(logs.read_output(spark, data_dir), fresh[0].unionByName(fresh[1]))


SINK_OUTPUT_AUDIT_SQL = f"""
WITH due AS ({ENRICH_PURCHASES_BATCH_SQL}),
had AS (SELECT DISTINCT ON (sink, log_partition, log_offset) * FROM stored_output),
had_counts AS (SELECT h.sink, h.rec_id, count(*) AS stored,
  bool_or(d.rec_id IS NOT NULL AND (h.key IS DISTINCT FROM d.key OR h.value IS DISTINCT FROM d.value)) AS differs
  FROM had h LEFT JOIN due d USING (sink, rec_id) GROUP BY ALL),
pairs AS (SELECT sink, rec_id, coalesce(stored, 0) AS stored, coalesce(stored, 0) > 1 AS repeated,
  stored IS NULL AS missing, due.rec_id IS NULL AS unexpected, coalesce(differs, false) AS differs, due.value AS expected_value
  FROM had_counts FULL JOIN due USING (sink, rec_id))
SELECT * FROM pairs WHERE repeated OR missing OR unexpected OR differs"""


def erase_deleted_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove the profiles of deleted users from the stored outputs and the changelog.

    Both are written below `out_dir` as new versions of `output` and
    `changelog`, which become the current ones once complete; the cleaned
    output is returned.
    """
    base, changes = out_dir or new_run_dir(spark, "erased_users"), logs.read_changes(spark, data_dir)
    write_version(spark, outputs.erase_from_changelog(changes), f"{base}/changelog")
    cleaned = outputs.erase_profiles(logs.read_output(spark, data_dir), logs.read_purchases(spark, data_dir), changes)
    return write_version(spark, cleaned, f"{base}/output")


ERASE_DELETED_USERS_SQL = "WITH " + DELIVERED_SQL + """,
had AS (SELECT DISTINCT ON (sink, log_partition, log_offset) * FROM stored_output),
looked AS (SELECT had.*, dp.value AS purchase, own.key IS NOT NULL AND own.value IS NULL AS own_erased,
                  named.key IS NOT NULL AS is_named, named.key IS NOT NULL AND named.value IS NULL AS named_erased
           FROM had LEFT JOIN dp USING (rec_id) LEFT JOIN lastc own ON own.key = had.key LEFT JOIN lastc named ON named.key = dp.value)
SELECT rec_id, sink, log_partition, log_offset, key,
       CASE WHEN sink = 'left' AND own_erased THEN 'Purchase=' || purchase || ',UserInfo=null' ELSE value END AS value
FROM looked WHERE CASE WHEN sink = 'left' THEN NOT own_erased OR purchase IS NOT NULL
                       WHEN is_named THEN NOT named_erased ELSE NOT own_erased END"""


def land_enriched_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored outputs as a consumer takes them in: the last record written for each purchase,
    split into purchase and profile. Records in no known form go to a quarantine as well."""
    base = out_dir or new_run_dir(spark, "landed_output")
    records = spark.read.schema(logs.OUTPUT_SCHEMA).parquet(logs.table_path(data_dir, logs.OUTPUT))
    last = records.groupBy("sink", "rec_id").agg(
        F.max(F.struct("log_offset", "log_partition", "key", "value")).alias("last")).select("sink", "rec_id", "last.*")
    landed = write_and_read(spark, last.withColumn("parsed", parse_text("value")), f"{base}/landed")
    write_and_read(spark, landed.where("parsed.matched IS NULL").select([f.name for f in logs.OUTPUT_SCHEMA]), f"{base}/quarantine")
    return landed.select("sink", "rec_id", "key", "parsed.*")


LAND_ENRICHED_OUTPUT_SQL = r"""
WITH last AS (SELECT * FROM stored_output QUALIFY row_number() OVER (PARTITION BY sink, rec_id
                ORDER BY log_offset DESC, log_partition DESC, key DESC NULLS LAST, value DESC NULLS LAST) = 1),
found AS (SELECT *, regexp_full_match(value, 'Purchase-(inner|left)join=.*?,UserInfo=\[.*\]', 's') AS hit,
                 regexp_full_match(value, 'Purchase=.*,UserInfo=null', 's') AS miss FROM last)
SELECT sink, rec_id, key,
       CASE WHEN hit THEN regexp_extract(value, '^Purchase-(?:inner|left)join=(.*?),UserInfo=\[', 1, 's')
            WHEN miss THEN regexp_extract(value, '^Purchase=(.*),UserInfo=null$', 1, 's') END AS purchase,
       CASE WHEN hit THEN regexp_extract(value, '^Purchase-(?:inner|left)join=.*?,UserInfo=\[(.*)\]$', 1, 's') END AS profile,
       CASE WHEN hit THEN true WHEN miss THEN false END AS matched
FROM found"""


def log_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets missing in each partition of every log, and the first of them, to replay from."""
    place = ["log_partition", "log_offset"]
    found = [logs.read_log(spark, data_dir, name).select(F.lit(name).alias("log"), *place)
             for name in (logs.CHANGES, logs.PURCHASES, logs.ORDER_REFS)]
    wire = logs.read_wire(spark, data_dir).select(F.concat(F.lit(f"{logs.WIRE}/"), "topic").alias("log"), *place)
    return outputs.offset_gaps(reduce(DataFrame.union, found, wire))


LOG_COMPLETENESS_REPORT_SQL = """
WITH positions AS (
  SELECT 'profile_changes' AS log, log_partition, log_offset FROM profile_changes
  UNION ALL SELECT 'purchase_events', log_partition, log_offset FROM purchase_events
  UNION ALL SELECT 'order_refs', log_partition, log_offset FROM order_refs
  UNION ALL SELECT 'wire_records/' || topic, log_partition, log_offset FROM wire_records),
steps AS (SELECT *, count(*) OVER (PARTITION BY log, log_partition) AS n,
                 lead(log_offset) OVER (PARTITION BY log, log_partition ORDER BY log_offset) AS next
          FROM (SELECT log, log_partition, log_offset, count(*) AS copies FROM positions GROUP BY ALL))
SELECT log, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS records,
       CAST(sum(copies) - count(*) AS BIGINT) AS copies, max(log_offset) - min(log_offset) + 1 - count(*) AS missing,
       min(log_offset + 1) FILTER (WHERE next > log_offset + 1) AS first_missing
FROM steps GROUP BY ALL"""
