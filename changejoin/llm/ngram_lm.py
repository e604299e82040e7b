"""Language-model scores by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it occurs at all, and the same small chance for every
word. How far each is trusted depends on how often the word before has been
seen. These mixture weights are learned by expectation-maximisation on
deleted counts: every occurrence in the training texts is predicted from all
the others, with its own count taken out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.llm.gram_counts import CountedBlocks, distinct
from changejoin.llm.text_arrays import LOWER_ASCII, Words, mix, slices

#: Contexts are bucketed by the power of two of their count.
BUCKETS = 24
#: Probabilities are told apart by half powers of two when the weights are learned.
STEPS, LEVELS = 2, 96
#: The end of a text, which is also what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
BASE_ADDED = 0.1


class Tokens:
    """The tokens of a block of texts: words, then an end, as single-word and pair hashes."""

    def __init__(self, block: pa.RecordBatch, power: int):
        word, row = [], []
        for first, last, raw, bounds in slices(block.column("text"), 1 << 62):
            words = Words(LOWER_ASCII[raw], bounds)
            word.append(np.insert(words.hashes(), words.bounds[1:], END))
            row.append(np.insert(words.rows, words.bounds[1:], np.arange(last - first)) + first)
        self.row = np.concatenate([np.zeros(0, int), *row])
        word = np.concatenate([np.zeros(0, np.uint64), *word])
        before = np.concatenate([[END], word[:-1]])
        single, pair = mix(word), mix(mix(before) * np.uint64(3) + word)
        # The last bit that counts tells words from pairs.
        cut = lambda h, bit: distinct(h, power) & ~np.uint64(1) | np.uint64(bit)
        self.keys, at = np.unique(np.concatenate([cut(single, 0), cut(pair, 1)]), return_inverse=True)
        self.single, self.pair = at[:len(word)], at[len(word):]
        self.before = np.concatenate([[-1], self.single[:-1]]) if len(word) else self.single
        if len(word):
            self.before[0] = self.single[np.flatnonzero(word == END)[0]]


def _count(block: pa.RecordBatch, power: int) -> tuple[np.ndarray, np.ndarray]:
    t = Tokens(block, power)
    learned = np.asarray(block.column("learn").to_numpy(zero_copy_only=False), float)[t.row]
    n = len(t.keys)
    return t.keys, np.bincount(t.single, learned, n) + np.bincount(t.pair, learned, n)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 0) + 1), BUCKETS - 1).astype(int)


def _estimates(t: Tokens, totals: np.ndarray, n: int, deleted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair and single-word estimates of each token, `deleted` occurrences of it taken out; count of its context."""
    context = totals[t.before].astype(float) - deleted
    pair = np.maximum(totals[t.pair] - float(deleted), 0) / np.maximum(context, 1)
    single = np.maximum(totals[t.single] - float(deleted), 0) / max(n - deleted, 1)
    return pair, single, context


def _level(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(np.round(-STEPS * np.log2(p)), 0, LEVELS - 2), LEVELS - 1).astype(int)


def learn_weights(rows: np.ndarray, uniform: float, rounds: int = 50) -> np.ndarray:
    """Weights of the pair, single-word and uniform estimates for each bucket of contexts.

    `rows` has bucket, level of the pair estimate, level of the single-word
    estimate and number of deleted occurrences.
    """
    value = np.append(2.0 ** (-np.arange(LEVELS - 1) / STEPS), 0)
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    for bucket in np.unique(rows[:, 0]):
        mine = rows[rows[:, 0] == bucket]
        p = np.column_stack([value[mine[:, 1]], value[mine[:, 2]], np.full(len(mine), uniform)])
        for _ in range(rounds):
            share = p * weights[bucket]
            share *= (mine[:, 3] / share.sum(1))[:, None]
            weights[bucket] = (share.sum(0) + 1e-3) / (share.sum() + 3e-3)
    return weights


def language_model_scores(spark: SparkSession, docs: DataFrame, learn, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Log probability of every whole text, from a model of the rows where `learn` holds.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-0.1 single-word model) and score (deleted interpolation),
    both as log10. A text has its words, in lower-case ASCII, and an end;
    null and empty texts have the end alone. An empty table gives an empty
    result; if no row is learned from, every word is equally unlikely.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = CountedBlocks(spark, rows, _count, "language-model")
    power, (n, types) = counted.power, counted.summary()
    uniform = 1 / (types + 1)

    def deleted_counts(block: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        t = Tokens(block, power)
        pair, single, context = _estimates(t, totals, n, 1)
        code = (_bucket(context) * LEVELS + _level(pair)) * LEVELS + _level(single)
        code = code[np.asarray(block.column("learn").to_numpy(zero_copy_only=False), bool)[t.row]]
        found, count = np.unique(code, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["code", "n"])

    # At most one row for each bucket and pair of levels.
    seen = np.array([(r["code"], r["n"]) for r in counted.map(deleted_counts, "code long, n long")
                     .groupBy("code").agg(F.sum("n").alias("n")).collect()], np.int64).reshape(-1, 2)
    code = seen[:, 0]
    weights = learn_weights(np.column_stack([code // LEVELS ** 2, code // LEVELS % LEVELS, code % LEVELS, seen[:, 1]]), uniform)

    def score(block: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        t = Tokens(block, power)
        pair, single, context = _estimates(t, totals, n, 0)
        w = weights[_bucket(context)]
        mixed = np.log10(w[:, 0] * pair + w[:, 1] * single + w[:, 2] * uniform)
        base = np.log10((totals[t.single] + BASE_ADDED) / (n + BASE_ADDED * (types + 1)))
        per_text = lambda v: np.bincount(t.row, v, len(block))
        whole = lambda v: pa.array(per_text(v).astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [block.column("id"), whole(np.ones(len(t.row))), whole(totals[t.single] > 0),
             pa.array(per_text(base)), pa.array(per_text(mixed))], ["id", "n_tokens", "n_known", "base_score", "score"])

    scored = counted.map(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         "base_score", "score")
