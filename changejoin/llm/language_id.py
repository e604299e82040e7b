"""Language identification: the family first, then the language within it.

A text is described by how often its letters follow one another in threes.
Linear support vector machines tell each language family from the others.
Within the winning family there is a machine for every pair of languages, and
they vote: each learns the differences between two close languages alone,
which those between distant ones would drown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from changejoin.config import new_run_dir
from changejoin.llm.text_arrays import NOT_LETTER, slices
from changejoin.sources.sinks import write_and_read

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"
LANGUAGE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
DIMENSIONS = 4096


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


def _features(texts: pa.Array) -> np.ndarray:
    """A row per text: square roots of the counts of hashed letter triples, scaled to length 1."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first, last, raw, bounds in slices(texts):
        # Anything but letters is one and the same gap between words.
        code = np.where(NOT_LETTER[raw], 0x20, raw).astype(np.uint32)
        if len(code) < 3:
            continue
        triple = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761) >> np.uint32(20)
        for row in range(last - first):
            seen = triple[bounds[row]:max(bounds[row], bounds[row + 1] - 2)]
            out[first + row] = np.sqrt(np.bincount(seen, minlength=DIMENSIONS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _svm(x: np.ndarray, positive: np.ndarray, ridge: float = 1e-3, steps: int = 200) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps.

    Both sides weigh the same, whatever their numbers.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead + 0.4 * (2 * x.T @ (weight * y * short) - ridge * ahead)
        w, ahead = after, after + k / (k + 3) * (after - w)
    return w


class FamilyTree:
    """The trained machines: one per family and, within a family, one per pair of languages."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        self.families = sorted({family_of(str(lang)) for lang in langs})
        self.members = {f: sorted(lang for lang in set(langs.tolist()) if family_of(lang) == f) for f in self.families}
        of = np.array([family_of(str(lang)) for lang in langs])
        self.top = self._one_versus_rest(x, of, self.families)
        self.within = {f: self._one_versus_one(x[of == f], langs[of == f], m) for f, m in self.members.items()}

    @staticmethod
    def _one_versus_rest(x: np.ndarray, label: np.ndarray, labels: list[str]) -> np.ndarray | None:
        return np.column_stack([_svm(x, label == one) for one in labels]) if len(labels) > 1 else None

    @staticmethod
    def _one_versus_one(x: np.ndarray, label: np.ndarray, labels: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """For each pair of labels a machine that is positive for the first."""
        either = {(a, b): (label == labels[a]) | (label == labels[b]) for a, b in combinations(range(len(labels)), 2)}
        return {(a, b): _svm(x[rows], label[rows] == labels[a]) for (a, b), rows in either.items()}

    @staticmethod
    def _vote(x: np.ndarray, machines: dict[tuple[int, int], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The winner of each row and the mean vote for it; a machine splits its vote by how sure it is."""
        if n == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        votes = np.zeros((len(x), n))
        for (a, b), machine in machines.items():
            first = 1 / (1 + np.exp(-8 * np.clip(x @ machine, -5, 5).astype(float)))
            votes[:, a] += first
            votes[:, b] += 1 - first
        return votes.argmax(1), votes.max(1) / (n - 1)

    @staticmethod
    def _choose(x: np.ndarray, machines: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The winner of each row and its share of all machines' votes."""
        if machines is None:
            return np.zeros(len(x), int), np.ones(len(x))
        votes = np.exp(4 * np.clip(x @ machines, -5, 5).astype(float))
        return votes.argmax(1), votes.max(1) / votes.sum(1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self._choose(x, self.top)
        lang = np.full(len(x), UNDETERMINED, object)
        for k, name in enumerate(self.families):
            if len(rows := np.flatnonzero(family == k)):
                best, sure = self._vote(x[rows], self.within[name], len(self.members[name]))
                lang[rows] = np.array(self.members[name], object)[best]
                score[rows] *= sure
        return lang, score


def _judge(tree: FamilyTree):
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [pa.array([], LANGUAGE)]
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                lang, score = tree.predict(_features(part))
                empty = pc.equal(pc.binary_length(part), 0).to_numpy(zero_copy_only=False)
                lang[empty], score[empty] = UNDETERMINED, 0
                found.append(pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], fields=list(LANGUAGE)))
            yield pa.concat_arrays(found)
    return judge


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            x = [row.tobytes() for row in _features(part.column(1)).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(x, pa.binary())], ["lang", "x"])


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def language_classifier(spark: SparkSession, labelled: DataFrame, per_language: int = 500,
                        text_col: str = "text", lang_col: str = "lang") -> Callable[[Column], Column]:
    """Train the machines; returns a function from a column of texts to one of (lang_pred, score).

    They learn from `per_language` texts of each language in `labelled`,
    chosen by a hash of the text; null languages are left out. A text that is
    null or has no letter is `und` with score 0, as is every text if nothing
    is labelled.
    """
    run = new_run_dir(spark, "language-id")
    known = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
             .where("lang IS NOT NULL").where(has_letter(F.col("text"))))
    # Places first, without the texts: only the chosen ones are moved.
    place = known.select("lang", F.xxhash64("text").alias("place")).distinct()
    limits = (place.groupBy("lang").agg(F.count("*").alias("n")).collect())
    share = F.lit(None).cast("double")
    for r in limits:
        share = F.when(F.col("lang") == r["lang"], min(1.0, 1.5 * per_language / r["n"])).otherwise(share)
    near = known.withColumn("place", F.xxhash64("text")).where(F.pmod("place", F.lit(1_000_000)) < share * 1_000_000)
    first = F.row_number().over(W.partitionBy("lang").orderBy(F.pmod("place", F.lit(1_000_000)), "place"))
    sample = write_and_read(spark, near.dropDuplicates(["lang", "place"]).withColumn("n", first)
                            .where(F.col("n") <= per_language).select("lang", "text"), f"{run}/sample")
    rows = sample.mapInArrow(_describe, "lang string, x binary").toPandas().sort_values(["lang", "x"])

    if rows.empty:
        return lambda text: F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(len(rows), DIMENSIONS).astype(np.float32)
    judge = F.arrow_udf(_judge(FamilyTree(x, rows["lang"].to_numpy(object))), "lang_pred string, score double")
    # Texts without letters are emptied first: empty ones come back as undetermined.
    return lambda text: judge(F.when(has_letter(text), text).otherwise(""))


def identify_languages(spark: SparkSession, docs: DataFrame, labelled: DataFrame, per_language: int = 500,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The language of every whole text of `docs`: id, lang_pred and score (0 to 1).

    See `language_classifier` for what it learns from and how odd texts are
    treated. Ids and labels take no part in a prediction.
    """
    classify = language_classifier(spark, labelled, per_language, text_col, lang_col)
    return docs.select(F.col(id_col), classify(F.col(text_col)).alias("found")).select(id_col, "found.*")
