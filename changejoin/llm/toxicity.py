"""Toxicity scores from class-conditional Kneser-Ney models of expressions.

An expression is a word or the beginning of one, so that inflected and
compound forms count together. For toxic and ordinary texts there is a model
each: an expression's discounted count plus a share of what both fall back to.
That backoff counts every expression once for each class it occurs in, however
often; rare expressions thus get nearly the same probability from both models,
and only repeated ones tell the classes apart.

A text is scored by the difference of its two log-likelihoods, each normalised
by the number of its expressions, seen before or not. In a long text a single
insult hardly moves that, so the ratios of its telling expressions count as
well: the two largest, and their sum in relation to the text's length. A logistic curve over these, fitted on texts the models haven't
seen, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.llm.text_arrays import NOT_LETTER, Words, slices
from changejoin.sources.sinks import write_and_read

DISCOUNT = 0.75
#: Beginnings of a word from this many bytes on are expressions; longer ones than LONGEST are not.
SHORTEST, LONGEST = 4, 12
#: An expression this much likelier in toxic texts (log ratio) and this frequent there can be telling by itself.
MIN_RATIO, MIN_COUNT = 1.0, 3
#: What the logistic curve is fitted on.
EVIDENCE = ("top", "second", "telling", "difference")


def _expressions(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct expressions of a run of texts: (hash, row)."""
    words = Words(raw, bounds, NOT_LETTER)
    whole = words.hashes()
    seen = whole ^ (words.rows.astype(np.uint64) << np.uint64(1))  # each word once per text
    _, first = np.unique(seen, return_index=True)
    length = (words.ends - words.starts)[first]
    found, rows = [whole[first]], [words.rows[first]]
    for size in range(SHORTEST, LONGEST + 1):
        longer = first[length > size]
        found.append(words.prefix_hashes(longer, size))
        rows.append(words.rows[longer])
    return np.concatenate(found), np.concatenate(rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold an expression, per run of texts."""
    for batch in batches:
        toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
        for first, last, raw, bounds in slices(batch.column(0)):
            found, rows = _expressions(raw, bounds)
            keys, at = np.unique(found, return_inverse=True)
            # The same expression may begin several words of a text: count it once there.
            pairs = np.unique(at.astype(np.int64) * (last - first) + rows)
            key, is_toxic = pairs // (last - first), toxic[first:last][pairs % (last - first)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), *(pa.array(np.bincount(key[is_toxic == t], minlength=len(keys)))
                                                  for t in (True, False))], ["key", "toxic", "ordinary"])


def _evidence(keys: np.ndarray, ratios: np.ndarray, telling: np.ndarray, unseen: float):
    """Per text the `EVIDENCE`: the two largest log ratios of telling expressions, their sum per
    expression, and the mean ratio of all expressions; those in neither model have the ratio `unseen`."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((len(EVIDENCE), len(batch)))
            for first, last, raw, bounds in slices(batch.column(1)):
                found, rows = _expressions(raw, bounds)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                seen = keys[at] == found
                every = np.where(seen, ratios[at], unseen)
                hit, size = seen & telling[at], np.maximum(np.bincount(rows, minlength=last - first), 1)
                out[2, first:last] = np.bincount(rows[hit], every[hit], last - first) / size
                out[3, first:last] = np.bincount(rows, every, last - first) / size
                ratio, row = every[hit], rows[hit]
                order = np.lexsort((-ratio, row))
                ratio, row = ratio[order], row[order]
                start = np.searchsorted(row, np.arange(last - first + 1))
                some = np.flatnonzero(np.diff(start) > 0)
                out[0, first + some] = ratio[start[some]]
                more = np.flatnonzero(np.diff(start) > 1)
                out[1, first + more] = ratio[start[more] + 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], ["id", *EVIDENCE])
    return measure


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method for a logistic curve; the constant comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def toxicity_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every whole text of `docs` from 0 to 1; higher means more likely toxic.

    `labels` has ids of `docs` and labels (1 toxic, 0 not; null labels are left
    out). The models learn from at most about `max_labelled` of these rows,
    chosen by a hash; a quarter of them fits the curve only. Equal texts
    count once. Null and empty texts get the score of a text without evidence.
    Without labelled texts of both kinds, every score is 0.
    """
    run = new_run_dir(spark, "toxicity")
    text = lambda c: F.lower(F.coalesce(F.col(c), F.lit("")))
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).where("toxic IS NOT NULL")
    share = min(1.0, max_labelled / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Small by the bound above, so the texts stay where they are.
    sample = write_and_read(spark, docs.select(F.col(id_col).alias("id"), text(text_col).alias("text")).join(F.broadcast(chosen), "id")
                            .groupBy("text").agg(F.max("toxic").alias("toxic"))
                            .withColumn("place", F.pmod(F.xxhash64("text"), F.lit(4))), f"{run}/sample")
    learn, fit = sample.where("place <> 3"), sample.where("place = 3")

    counts = write_and_read(spark, learn.select("text", "toxic").mapInArrow(_count, "key long, toxic long, ordinary long")
                            .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
                            f"{run}/counts")
    n = counts.agg(*[f(F.col(c)).alias(f"{c}_{k}") for c in ("toxic", "ordinary")
                     for k, f in (("sum", F.sum), ("types", lambda x: F.sum((x > 0).cast("long"))))]).first()
    if not n["toxic_sum"] or not n["ordinary_sum"]:
        return docs.select(F.col(id_col), F.lit(0.0).alias("score"))
    types = n["toxic_types"] + n["ordinary_types"]
    shared = ((F.col("toxic") > 0).cast("int") + (F.col("ordinary") > 0).cast("int")) / types

    def log_probability(c: str) -> Column:
        kept = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / n[f"{c}_sum"]
        return F.log(kept + DISCOUNT * n[f"{c}_types"] / n[f"{c}_sum"] * shared)

    # The expressions of a bounded sample, 17 bytes each as columns; as row objects they would take many times that.
    ratio = log_probability("toxic") - log_probability("ordinary")
    model = counts.select("key", ratio.alias("ratio"), ((ratio >= MIN_RATIO) & (F.col("toxic") >= MIN_COUNT)).alias("telling")).toArrow()
    keys = model["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    backoff = [n[f"{c}_types"] / n[f"{c}_sum"] for c in ("toxic", "ordinary")]
    measure = _evidence(keys[order], model["ratio"].to_numpy()[order], model["telling"].to_numpy()[order],
                        float(np.log(backoff[0] / backoff[1])))

    columns = "".join(f", {c} double" for c in EVIDENCE)
    seen = fit.select(F.col("toxic").cast("int").alias("id"), "text").mapInArrow(measure, "id int" + columns).toPandas()
    *weights, constant = _logistic(seen[list(EVIDENCE)].to_numpy(), seen["id"].to_numpy(float)).tolist()
    kind = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(F.col(id_col).alias("id"), text(text_col).alias("text")).mapInArrow(measure, f"id {kind}" + columns)
    total = sum((F.col(c) * w for c, w in zip(EVIDENCE, weights)), F.lit(constant))
    return measured.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-total))).alias("score"))
