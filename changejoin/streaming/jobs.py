"""The enrichment job and its parts as restartable streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.functions.text import left_text
from changejoin.operators import changelog as cl
from changejoin.operators.delivery import LOG_ORDER, first_delivery
from changejoin.operators.enrich import enrich, enrich_asof, enrich_waiting
from changejoin.operators.landing import as_log, as_wire, land_records
from changejoin.operators.sequence import bucket_plan, heavy_keys
from changejoin.plans.enrich_jobs import render_outputs
from changejoin.sources.logs import LOG_COLUMNS as LOG_COLS
from changejoin.sources.logs import ENRICHED_ORDERS_TOPIC, INNER_TOPIC, LEFT_TOPIC, LOG_SCHEMA, PURCHASE_TOPIC, USER_TOPIC
from changejoin.sources.notes import notes, put_note, read_note
from changejoin.sources.sinks import publish, write_and_read, write_table, write_version
from changejoin.sources.upserts import UpsertTable
from changejoin.streaming.delivery import delivery_updates, new_deliveries
from changejoin.streaming.runner import batch_path, run_foreach_batch, run_to_files


def _landed_batch(spark: SparkSession, batch: DataFrame, columns: list[str], folder: str, batch_id: int,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Store the records a micro-batch delivers and return them read back.

    The stored batch is a durable cut of the lineage. It is read through the
    job's own session, as a micro-batch's session plans without adaptive
    execution: the joins that follow are planned by measured sizes, and a hot
    buyer is split. A retried batch overwrites its folder. `partition_by` names
    the last of `columns`, if readers want only the files of some of their values.
    """
    path, delivered = batch_path(folder, batch_id), new_deliveries(batch, columns)
    write_table(delivered, path, partition_by)
    return spark.read.schema(delivered.schema).parquet(path)


def _delivered_dir(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "-delivered"


def copy_stream(stream: DataFrame, out_dir: str, checkpoint: str, **kw):
    """Land a stream unchanged into a Parquet folder, each input row once."""
    return run_to_files(stream, out_dir, checkpoint, **kw)


def dedupe_stream(stream: DataFrame, out_dir: str, checkpoint: str, retention: str | None = None,
                  **kw):
    """Land a stream with each record id once.

    Each micro-batch writes the records it delivers first (see
    `delivery_updates`) under its batch id. Seen ids stay in the state store
    across batches and restarts. No watermark bounds that state: a copy may
    arrive any time later, and late records must not be dropped; pass
    `retention` to bound the state instead (see `delivery_updates`).
    """
    updates = delivery_updates(stream, retention=retention)
    cols = stream.columns

    def write_new(batch: DataFrame, batch_id: int) -> None:
        write_table(new_deliveries(batch, cols), batch_path(out_dir, batch_id))

    return run_foreach_batch(updates, write_new, checkpoint, output_mode="update", **kw)


CHANGE = "key STRING, seq BIGINT, log_partition INT, log_offset BIGINT, value STRING"
CHANGE_COLS = [c.split()[0] for c in CHANGE.split(", ")]


def key_state(spark: SparkSession, state_dir: str) -> UpsertTable:
    """The stored last change of every key, deletes kept so that a late older
    change can't revive a deleted key."""
    return UpsertTable(spark, state_dir, CHANGE, "key", LOG_ORDER)


def maintain_table(changes: DataFrame, state_dir: str, checkpoint: str, **kw):
    """Keep the user table current from a changelog stream.

    Each batch puts its changes into the stored key state (see `key_state`),
    which rewrites only what it touches; the stream itself keeps no state.
    """
    state = key_state(changes.sparkSession, state_dir)
    return run_foreach_batch(changes.select(CHANGE_COLS), state.upsert, checkpoint, **kw)


def current_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The live table as of the last finished batch: last change per key, deleted keys removed."""
    return cl.live_table(key_state(spark, state_dir).read())


def enrich_outputs(purchases: DataFrame, table: DataFrame, out_dir: str, checkpoint: str,
                   **kw):
    """The two outputs of the enrichment job, from a purchase stream.

    Each micro-batch: the purchases delivered now (each record id once, its
    first copy), stored once and read back for both joins; the inner
    output (lookup by value) and the left output (lookup by key) are written
    to `sink=inner` and `sink=left` under the batch id, overwriting a retried
    batch.
    """
    spark, updates = purchases.sparkSession, delivery_updates(purchases)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        fresh = _landed_batch(spark, batch, LOG_COLS, _delivered_dir(checkpoint), batch_id)
        inner, left = render_outputs(fresh, table)
        write_table(inner.drop("sink"), batch_path(f"{out_dir}/sink=inner", batch_id))
        write_table(left.drop("sink"), batch_path(f"{out_dir}/sink=left", batch_id))

    return run_foreach_batch(updates, write_both, checkpoint, output_mode="update", **kw)


def read_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both written outputs, labelled by sink."""
    return spark.read.parquet(out_dir).select("sink", "rec_id", "seq", "key", "value")


def enrich_current(purchases: DataFrame, table: Callable[[], DataFrame], out_dir: str,
                   checkpoint: str, run: int | None = None, **kw):
    """Left-enrich a purchase stream against the table as it stands per batch.

    `table()` is called at the start of every micro-batch; with
    `lambda: current_table(spark, state_dir)` it re-reads the stored
    table of `maintain_table`, so updates that finished between batches
    are seen by the next one. Each record id is enriched once, in the batch
    that first delivers it; `run` labels the rows of one run of the job.
    """
    spark, updates = purchases.sparkSession, delivery_updates(purchases)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _landed_batch(spark, batch, LOG_COLS, _delivered_dir(checkpoint), batch_id).where(
            F.col("key").isNotNull() & F.col("value").isNotNull())
        out = (enrich(fresh, table(), "key", "left")
               .select("rec_id", "seq", "key", left_text("value", "profile").alias("value")))
        if run is not None:
            out = out.withColumn("run", F.lit(run))
        write_table(out, batch_path(out_dir, batch_id))

    return run_foreach_batch(updates, enrich_batch, checkpoint, output_mode="update", **kw)


def enrich_by_value_stream(orders: DataFrame, table: DataFrame, out_dir: str, checkpoint: str,
                           **kw):
    """Streaming foreign-key lookup: order events joined, inner, to the static
    table on the user their value names; each record id once."""
    spark, updates = orders.sparkSession, delivery_updates(orders)

    def write_matches(batch: DataFrame, batch_id: int) -> None:
        ev = _landed_batch(spark, batch, LOG_COLS, _delivered_dir(checkpoint), batch_id).where(F.col("value").isNotNull())
        out = enrich(ev, table, "value", "inner").select("rec_id", "key", "value", "profile")
        write_table(out, batch_path(out_dir, batch_id))

    return run_foreach_batch(updates, write_matches, checkpoint, output_mode="update", **kw)


def left_output_stream(purchases: DataFrame, table: DataFrame, out_dir: str, checkpoint: str,
                       kafka_servers: str | None = None, topic: str | None = None, **kw):
    """Append the rendered left output of a purchase stream to a folder or topic.

    Each micro-batch appends the purchases delivered in it (each record id
    once, its first copy). To a folder: one sub-folder per batch id, which a
    retried batch overwrites, so no row is written twice. To a topic (with
    `kafka_servers` and `topic`; needs the Spark Kafka connector): the rows
    are published keyed by purchase key, and readers drop a retried batch's
    copies by record id, which travels in the record headers.
    """
    spark, updates = purchases.sparkSession, delivery_updates(purchases)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        ev = _landed_batch(spark, batch, LOG_COLS, _delivered_dir(checkpoint), batch_id).where(
            F.col("key").isNotNull() & F.col("value").isNotNull())
        out = (enrich(ev, table, "key", "left")
               .select("rec_id", "seq", "key", left_text("value", "profile").alias("value")))
        if kafka_servers and topic:
            publish(as_wire(out.withColumn("topic", F.lit(topic))), kafka_servers, fmt="kafka")
        else:
            write_table(out.drop("seq"), batch_path(out_dir, batch_id))

    return run_foreach_batch(updates, append_batch, checkpoint, output_mode="update", **kw)


def land_wire_stream(wire: DataFrame, out_dir: str, checkpoint: str, **kw):
    """Land raw broker records continuously: one folder per destination
    (each input topic, and the quarantine), each record once across batches
    and restarts."""
    landed = land_records(wire)
    dest = F.when(F.col("problem").isNotNull(), F.lit("quarantine")).otherwise(F.col("topic"))
    return run_to_files(landed.withColumn("dest", dest), out_dir, checkpoint,
                        partition_by=["dest"], **kw)


LANDED_SCHEMA = ("topic STRING, log_partition INT, log_offset BIGINT, record_ts TIMESTAMP, "
                 "key STRING, value STRING, rec_id BIGINT, seq BIGINT, problem STRING, dest STRING")


def landed_log_stream(spark: SparkSession, landed_dir: str, topic: str) -> DataFrame:
    """The records `land_wire_stream` landed for `topic`, read as a log stream.

    The landing folder is read at its root, so the file sink's commit log
    decides which files exist and a half-written batch is never seen; the
    destination is a partition column, so other topics' files are skipped.
    """
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(landed_dir)
    return as_log(landed.where(F.col("dest") == F.lit(topic)), topic)


def enrich_topics(wire: DataFrame, work_dir: str, name: str = "enrich-topics", servers: str | None = None):
    """The whole job from topic to topic, as an application that can be stopped at any time.

    `wire` streams the raw records of both input topics. They are landed first,
    bad ones in a quarantine. The user table is then taken from all user
    records landed so far, so it is complete before a purchase is joined.
    Landed purchases stream into both joins, and each batch's records for both
    output topics are stored in one write below `work_dir`/published: either
    all of a batch is there or nothing. With `servers`, each stored batch is
    then sent to the broker; one that is sent again after a crash has the same record ids in its
    headers, by which readers drop copies.

    Started again on its `work_dir`, the application goes on after the last
    record it took in. `name` labels its queries.
    """
    spark, landed = wire.sparkSession, f"{work_dir}/landed"
    land_wire_stream(wire, landed, f"{work_dir}/checkpoints/landing", name=f"{name}-landing")
    changes = first_delivery(as_log(spark.read.schema(LANDED_SCHEMA).parquet(landed), USER_TOPIC))
    table = write_version(spark, cl.live_table(changes), f"{work_dir}/users")

    def publish_both(batch: DataFrame, batch_id: int) -> None:
        fresh = _landed_batch(spark, batch, LOG_COLS, f"{work_dir}/delivered", batch_id)
        inner, left = render_outputs(fresh, table)
        topic = F.when(F.col("sink") == "inner", INNER_TOPIC).otherwise(LEFT_TOPIC)
        path = batch_path(f"{work_dir}/published", batch_id)
        publish(as_wire(inner.unionByName(left).withColumn("topic", topic)), path)
        if servers:
            publish(spark.read.parquet(path), servers, fmt="kafka")

    purchases = delivery_updates(landed_log_stream(spark, landed, PURCHASE_TOPIC))
    return run_foreach_batch(purchases, publish_both, f"{work_dir}/checkpoints/publishing", output_mode="update",
                             name=f"{name}-publishing")


def _tagged(changes: DataFrame, purchases: DataFrame) -> DataFrame:
    """Both logs as one stream; `side` 0 marks changes, 1 purchases."""
    return (changes.withColumn("side", F.lit(0))
            .unionByName(purchases.withColumn("side", F.lit(1))))


def _joinable(landed: DataFrame) -> DataFrame:
    return landed.where((F.col("side") == 1) & F.col("key").isNotNull() & F.col("value").isNotNull()).select(LOG_COLS)


def _changes(landed: DataFrame) -> DataFrame:
    return landed.where((F.col("side") == 0) & F.col("key").isNotNull())


class SendTimeEnrichment:
    """Send-time enrichment on streams, whatever comes first and however it is cut.

    Each purchase gets the profile version in force at its seq. Versions of
    all keys are stored by key, so a purchase may come long after them. A
    purchase that comes before is held until every partition of the changelog
    has gone past its seq, as a partition delivers its records in send order. What is
    still held when the logs end is written by `finish`.

    A batch first stores its own records, then writes its output, then a note on
    how far the changelog has come. A batch that is repeated after a crash
    reads the state of the one before it and overwrites what it left behind.

    `partitions` is how many the changelog has. Purchases are held until each was
    heard from; by default only those seen so far count.
    """

    def __init__(self, spark: SparkSession, state_dir: str, out_dir: str, partitions: int = 1):
        self.spark, self.state_dir, self.out_dir, self.partitions = spark, state_dir, out_dir, partitions
        self.versions = UpsertTable(spark, f"{state_dir}/versions", CHANGE, "key", LOG_ORDER, history=True)

    def run(self, changes: DataFrame, purchases: DataFrame, checkpoint: str, **kw):
        """Take in both logs as far as they are there, or for good with `available_now=False`."""
        updates = delivery_updates(_tagged(changes, purchases), id_cols=("side", "rec_id"))
        return run_foreach_batch(updates, self._step, checkpoint, output_mode="update", **kw)

    def _last(self, before: int | None = None) -> tuple[int, dict[str, int], DataFrame]:
        """The last finished batch, the seq each partition has reached, and the purchases held since."""
        done = [int(n) for n in notes(self.spark, f"{self.state_dir}/_reached") if before is None or int(n) < before]
        empty = self.spark.createDataFrame([], LOG_SCHEMA)
        if not done:
            return -1, {}, empty
        reached = json.loads(read_note(self.spark, f"{self.state_dir}/_reached", f"{done[-1]:012d}"))
        if f"{done[-1]:012d}" in notes(self.spark, f"{self.state_dir}/_released"):
            return done[-1], reached, empty
        return done[-1], reached, self.spark.read.schema(LOG_SCHEMA).parquet(batch_path(f"{self.state_dir}/held", done[-1]))

    def _scan(self, purchases: DataFrame) -> tuple[DataFrame, dict]:
        """The versions of the purchases' keys, and how an ordered scan over both is cut."""
        known = self.versions.read().join(purchases.select("key").distinct(), "key", "left_semi")
        heavy = heavy_keys(purchases, "key")
        if heavy is not None and heavy.isEmpty():  # every key stays whole
            return known, {"width": 1, "buckets": 1}
        width, buckets = bucket_plan(purchases.select(F.col("seq").alias("_t")), "_t")
        return known, {"width": width, "buckets": buckets, "heavy": heavy}

    def _write(self, purchases: DataFrame, path: str) -> None:
        known, cut = self._scan(purchases)
        write_table(enrich_asof(purchases, known, "key", "left", keyed=True, **cut)
                    .select("rec_id", "seq", "key", "value", "profile", "profile_seq"), path)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if name in notes(self.spark, f"{self.state_dir}/_reached"):
            return
        _, reached, held = self._last(batch_id)
        fresh = _landed_batch(self.spark, batch, [*LOG_COLS, "side"], f"{self.state_dir}/delivered", batch_id, ["side"])
        self.versions.upsert(_changes(fresh), batch_id)
        for r in fresh.where("side = 0").groupBy("log_partition").agg(F.max("seq").alias("seq")).collect():
            reached[str(r.log_partition)] = max(r.seq, reached.get(str(r.log_partition), r.seq))
        through = min(reached.values()) if len(reached) >= self.partitions else None
        self._release(_joinable(fresh).unionByName(held), through, batch_id)
        put_note(self.spark, f"{self.state_dir}/_reached", name, json.dumps(reached))

    def _release(self, waiting: DataFrame, through: int | None, batch_id: int) -> None:
        """Write the purchases sent before `through`, hold the others."""
        passed = F.col("seq") < through
        self._write(waiting.where(passed), batch_path(self.out_dir, batch_id))
        write_table(waiting.where(F.coalesce(~passed, F.lit(True))), batch_path(f"{self.state_dir}/held", batch_id))

    def finish(self) -> None:
        """Write the purchases still held, once both logs have ended."""
        last, _, held = self._last()
        if last >= 0 and not held.isEmpty():
            self._write(held, f"{batch_path(self.out_dir, last)}-rest")
            put_note(self.spark, f"{self.state_dir}/_released", f"{last:012d}")


class WaitingEnrichment(SendTimeEnrichment):
    """Send-time enrichment that gives users a while to be created.

    A purchase that finds a profile is written as soon as the changelog has
    passed it. One without is held on until its buyer gets a profile, or the
    changelog is `wait` (in seq) past it.
    """

    def __init__(self, *args, wait: int, **kw):
        super().__init__(*args, **kw)
        self.wait = wait

    def _judged(self, purchases: DataFrame, through: int | None, path: str) -> DataFrame:
        """Purchases with their outcome; lookups are stored under the name of the folder they are written to."""
        known, cut = self._scan(purchases)
        store = lambda rows, name: write_and_read(self.spark, rows, f"{self.state_dir}/{name}/{path.rsplit('/', 1)[-1]}")
        return enrich_waiting(purchases, known, self.wait, through, store, **cut)

    def _write(self, purchases: DataFrame, path: str) -> None:
        write_table(self._judged(purchases, None, path), path)

    def _release(self, waiting: DataFrame, through: int | None, batch_id: int) -> None:
        held, passed = batch_path(f"{self.state_dir}/held", batch_id), F.col("seq") < through
        path = batch_path(self.out_dir, batch_id)
        judged = self._judged(waiting.where(passed), through, path)
        write_table(judged.where("outcome IS NOT NULL"), path)
        write_table(judged.where("outcome IS NULL").select(LOG_COLS)
                    .unionByName(waiting.where(F.coalesce(~passed, F.lit(True))).select(LOG_COLS)), held)


ENRICHED_ORDER = "order_id STRING, user_id STRING, order_seq BIGINT, profile STRING, profile_seq BIGINT, through BIGINT"
ENRICHED_ORDER_COLS = [c.split()[0] for c in ENRICHED_ORDER.split(", ")[:-1]]


def enriched_orders(spark: SparkSession, work_dir: str) -> UpsertTable:
    """The orders that `maintain_orders` keeps; removed ones have a NULL user."""
    return UpsertTable(spark, f"{work_dir}/enriched", ENRICHED_ORDER, "order_id", ("through",))


def maintain_orders(orders: DataFrame, changes: DataFrame, work_dir: str, **kw):
    """Keep orders with their user's current profile up to date as both logs change.

    Both are changelogs, stored by key. A batch looks again at the orders
    it holds and at those of users it changes. Rows that come out different
    are put into the stored table (see `enriched_orders`) and published below `work_dir`/published as
    keyed records: the order as JSON, NULL for a removed one. A batch repeated after a crash
    starts from the tables as the one before left them.
    """
    spark, table = orders.sparkSession, enriched_orders(orders.sparkSession, work_dir)
    last_orders, users = key_state(spark, f"{work_dir}/orders"), key_state(spark, f"{work_dir}/users")

    def step(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(f"{work_dir}/arrived", batch_id)
        write_table(batch, path)
        fresh = spark.read.schema(batch.schema).parquet(path)
        users.upsert(_changes(fresh), batch_id)
        last_orders.upsert(fresh.where("side = 1"), batch_id)
        own = fresh.where("side = 1").select("key").distinct().withColumn("_own", F.lit(True))
        named = _changes(fresh).select(F.col("key").alias("value")).distinct().withColumn("_named", F.lit(True))
        touched = last_orders.read(batch_id).join(own, "key", "left").join(named, "value", "left").where("_own OR _named")
        now = enrich(touched.select(F.col("key").alias("order_id"), F.col("value").alias("user_id"),
                                    F.when(F.col("value").isNotNull(), F.col("seq")).alias("order_seq")),
                     cl.live_table(users.read(batch_id)), "user_id", "left")
        row = F.struct(*ENRICHED_ORDER_COLS[1:])
        before = table.read(batch_id - 1).select("order_id", row.alias("_before"))
        nothing = F.struct(*[F.lit(None).cast(now.schema[c].dataType).alias(c) for c in ENRICHED_ORDER_COLS[1:]])
        changed = write_and_read(
            spark, now.join(before, "order_id", "left").where(~row.eqNullSafe(F.coalesce("_before", nothing))).select(ENRICHED_ORDER_COLS),
            batch_path(f"{work_dir}/changed", batch_id))
        publish(changed.select(F.lit(ENRICHED_ORDERS_TOPIC).alias("topic"), F.col("order_id").alias("key"),
                               F.when(F.col("user_id").isNotNull(), F.to_json(row)).alias("value")),
                batch_path(f"{work_dir}/published", batch_id), order_col="key")
        table.upsert(changed.withColumn("through", F.lit(batch_id).cast("bigint")), batch_id)

    return run_foreach_batch(_tagged(changes, orders), step, f"{work_dir}/checkpoint", **kw)


def enrich_live(changes: DataFrame, purchases: DataFrame, state_dir: str, out_dir: str,
                checkpoint: str, **kw):
    """The job as it runs live: each micro-batch first applies its changes to
    the table, then left-enriches its purchases against the table as it then
    stands. Purchases in one batch all see the same table state."""
    spark = changes.sparkSession
    updates = delivery_updates(_tagged(changes, purchases), id_cols=("side", "rec_id"))
    state = key_state(spark, f"{state_dir}/table")

    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = _landed_batch(spark, batch, [*LOG_COLS, "side"], f"{state_dir}/delivered", batch_id)
        state.upsert(_changes(fresh), batch_id)
        buys = _joinable(fresh)
        table = cl.live_table(state.read(batch_id).join(buys.select("key").distinct(), "key", "left_semi"))
        out = (enrich(buys, table, "key", "left")
               .select("rec_id", "seq", "key", left_text("value", "profile").alias("value"),
                       "profile_seq"))
        write_table(out, batch_path(out_dir, batch_id))

    return run_foreach_batch(updates, step, checkpoint, output_mode="update", **kw)


def enrichment_run(purchases: DataFrame, changes: DataFrame, work_dir: str, run: int, **kw):
    """One run of the restartable enrichment job.

    At start the table is rebuilt from the whole changelog visible now
    (delivered changes, last per key, deletes removed) and stored for this
    run; then the purchase stream is consumed from where the checkpoint in
    `work_dir` left off, and every purchase delivered in this run is
    left-enriched once and labelled with `run`.
    """
    spark = purchases.sparkSession
    table_path = f"{work_dir}/tables/run={run}"
    write_table(cl.live_table(first_delivery(changes).where(F.col("key").isNotNull())), table_path)
    table = spark.read.parquet(table_path)
    return enrich_current(purchases, lambda: table, f"{work_dir}/out", f"{work_dir}/checkpoint",
                          run=run, **kw)
