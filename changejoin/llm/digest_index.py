"""Exact deduplication against a stored index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text
ever added. New data is reduced to its own distinct digests, which a
sort-merge anti-join checks against the index without shuffling the index;
those not found are appended. Texts themselves are read once and never
shuffled: everything after the digest moves rows of some forty bytes.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.sources.notes import notes, put_note
from changejoin.sources.sinks import write_and_read


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space; null counts as empty."""
    one_space = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(one_space, 256))


class DigestIndex:
    """A digest index stored in the folder `path`, empty if the folder is new.

    `buckets` is fixed when the index is created, by default as the session's number of
    shuffle partitions, and kept with it: whoever opens the index again gets the same.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None,
                 id_type: str = "bigint"):
        self.spark, self.path, self.id_type = spark, path, id_type
        known = notes(spark, f"{path}/_buckets")
        if not known:
            put_note(spark, f"{path}/_buckets", str(buckets or spark.conf.get("spark.sql.shuffle.partitions")))
            known = notes(spark, f"{path}/_buckets")
        self.buckets = int(known[0])

    def rows(self) -> DataFrame:
        """The index as a plain table."""
        return self.spark.read.schema(f"digest BINARY, keep_id {self.id_type}").parquet(self.path)

    @contextlib.contextmanager
    def _bucketed(self) -> Iterator[str]:
        """Name of a catalog table over the index, so that joins use its buckets; the index outlives it."""
        name = f"digest_index_{uuid.uuid4().hex[:12]}"
        self.spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id {self.id_type}) USING parquet "
                       f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate `docs` against the index and themselves, and append what is new.

        Returns one row per document: its id, keep_id (the row that stays: the
        first one indexed, or the smallest id among new rows), group_size
        (equal texts in `docs`), kept and digest. Adding the same rows again
        changes nothing and returns the same decisions, so a job that failed
        half-way can be repeated. Null texts count as empty ones; an empty
        table gives an empty result. Rows that repeat an id and its text are all kept or all not.
        """
        run = new_run_dir(self.spark, "digests")
        seen = write_and_read(self.spark, docs.select(
            F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), f"{run}/seen")
        groups = write_and_read(self.spark, seen.groupBy("digest").agg(
            F.min("id").alias("keep_id"), F.count("*").alias("group_size")), f"{run}/groups")
        with self._bucketed() as table:
            new = groups.join(self.spark.table(table).hint("merge"), "digest", "left_anti")
            # Sorted by bucket in the write itself; one task writes each bucket's file.
            new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(table)
            decided = write_and_read(self.spark, self._decisions(groups, table), f"{run}/decided")
        return (seen.join(decided, "digest")
                .select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))

    def _decisions(self, groups: DataFrame, table: str) -> DataFrame:
        """The row that stays for each digest; the index is read by bucket, not shuffled."""
        self.spark.sql(f"REFRESH TABLE {table}")
        return groups.select("digest", "group_size").join(self.spark.table(table).hint("merge"), "digest")
