"""A stored table kept current by writing only what changed.

Rows are split into parts by a hash of their key. Every upsert adds a layer of
new rows to the parts it touches. A layer is folded into a part's older ones as soon as
it has grown to half their size, so each part keeps few layers and each row is
rewritten few times, however small the upserts and large the table. A note
written last says which layers make up the table; what a crash left behind is
never read, and an upsert that is repeated after it finished does nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.sources.notes import notes, put_note, read_note
from changejoin.sources.sinks import write_table


class UpsertTable:
    """The table at `path`: of the rows with one key, that with the largest `order` counts.

    `schema` lists all columns, in the order returned. `parts` is fixed when the
    table is first written and read back afterwards; by default it is the
    session's number of shuffle partitions. With `history` all rows stay, not
    only the last of each key; they must differ in `order`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, order: tuple[str, ...],
                 parts: int | None = None, history: bool = False):
        self.spark, self.path, self.schema, self.key, self.order = spark, path, schema, key, order
        self.history = history
        self.parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def versions(self) -> list[int]:
        """Finished upserts, in order."""
        return sorted(int(n) for n in notes(self.spark, f"{self.path}/_finished"))

    def _layers(self, through: int | None) -> dict[int, list]:
        """For each part its layers as (name, rows), oldest first, after upsert `through`."""
        known = [v for v in self.versions() if through is None or v <= through]
        if not known:
            return {}
        note = json.loads(read_note(self.spark, f"{self.path}/_finished", f"{known[-1]:019d}"))
        self.parts = note["parts"]
        return {int(p): layers for p, layers in note["layers"].items()}

    def _rows(self, layers: dict[int, list]) -> DataFrame:
        """Rows of the given layers, with older versions of a key still among them."""
        parts_of: dict[str, list[int]] = {}
        for part, of_part in layers.items():
            for name, _ in of_part:
                parts_of.setdefault(name, []).append(part)
        if not parts_of:
            return self.spark.createDataFrame([], f"{self.schema}, part int")
        live = F.lit(False)
        for name, parts in parts_of.items():
            live = live | ((F.col("layer") == name) & F.col("part").isin(parts))
        return (self.spark.read.schema(f"{self.schema}, layer string, part int").option("basePath", self.path)
                .parquet(*(f"{self.path}/layer={name}" for name in parts_of)).where(live).drop("layer"))

    def _latest(self, rows: DataFrame) -> DataFrame:
        if self.history:
            return rows
        keys = [self.key, "part"]
        rest = [c for c in rows.columns if c not in keys and c not in self.order]
        last = F.max(F.struct(*self.order, *rest)).alias("_last")
        return rows.groupBy(*keys).agg(last).select(*(c if c in keys else F.col(f"_last.{c}") for c in rows.columns))

    def read(self, through: int | None = None) -> DataFrame:
        """The table now, or as it was after upsert `through`; deletes are rows like others."""
        layers = self._layers(through)
        rows = self._rows(layers)
        return (self._latest(rows) if any(len(x) > 1 for x in layers.values()) else rows).drop("part")

    def upsert(self, rows: DataFrame, version: int, distinct: bool = False) -> None:
        """Put `rows` in; `version` numbers upserts and must grow. Rows without a key are left out.

        `distinct` says that `rows` has each key once. If the table has rows already, `rows` is then read
        twice and should be stored: parts about to be folded are written only once, new rows and older ones together.
        """
        if version in self.versions():
            return
        layers = self._layers(version - 1)
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        added = f"{version:019d}"
        columns = [c.split()[0] for c in self.schema.split(",")]
        rows = rows.where(F.col(self.key).isNotNull()).select(*columns, part.alias("part"))
        written = not (distinct and layers)
        if written:
            # A key with many new rows is reduced before they are dealt out.
            self._write(rows if distinct else self._latest(rows), added)
            rows = self._rows({p: [[added, None]] for p in range(self.parts)})
        fold = {}
        for p, count in rows.groupBy("part").count().collect():
            older = layers.setdefault(p, [])
            total, first = count, len(older)
            while first and older[first - 1][1] <= 2 * total:
                first -= 1
                total += older[first][1]
            if first < len(older):
                fold[p] = older[first:]
                layers[p] = older[:first] + [[f"{added}-folded", total]]
            else:
                older.append([added, count])
        folded = F.col("part").isin(list(fold))
        if not written:
            self._write(rows.where(~folded), added)
        if fold:
            self._write(self._rows(fold).unionByName(rows.where(folded)), f"{added}-folded", reduce=True)
        put_note(self.spark, f"{self.path}/_finished", added, json.dumps({"parts": self.parts, "layers": layers}))

    def _write(self, rows: DataFrame, layer: str, reduce: bool = False) -> None:
        """Store a layer; with `reduce` only the last row of each key, which needs no further shuffle."""
        dealt = rows.repartition(self.parts, "part")
        write_table(self._latest(dealt) if reduce else dealt, f"{self.path}/layer={layer}", partition_by=["part"])
