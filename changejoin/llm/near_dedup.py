"""Near-duplicate documents by consistent weighted sampling.

A text is a set of five-word shingles, each weighing its frequency in the text
times a dampened inverse document frequency. Improved consistent weighted
sampling draws signatures that two texts share as often as their weighted
Jaccard similarity; bands of several draws put similar texts into a common
bucket. Every link is then verified on the full sets.

Copies come in groups of thousands, so buckets aren't expanded into pairs:

* texts with the same shingles are one candidate;
* the members of a small bucket are all compared;
* in a larger one, each is compared with two of them, its pivots. One is the
  smallest id, the other differs from band to band. This ties most of a group
  together with few comparisons;
* then those outside the main class of their bucket meet all its members of
  other classes, block by block. Coarse histograms of the shingles bound the
  similarity from above, so only pairs that may be links leave a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.llm.components import components
from changejoin.llm.gram_counts import CountedBlocks, distinct
from changejoin.llm.text_arrays import Words, mix, ngrams, returns_memory, slices
from changejoin.sources.sinks import write_and_read

SHINGLE_WORDS = 5
#: At a similarity of 0.8 two texts miss all bands once in 4,500 pairs, at 0.85 once in 140,000.
BANDS, ROWS = 16, 4
#: A shingle found in one text weighs up to this much more than one found in all. Kept small:
#: otherwise the copies of a large group would make their common shingles worthless.
IDF_SHARE = 0.25
SEPARATOR = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

# Random draws of the sampling scheme, looked up by 16 bits of a shingle's hash.
_random = np.random.default_rng(11)
_R = _random.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _random.uniform(0, 1, 1 << 16).astype(np.float32)
#: The part of a key that doesn't depend on the weight. Raised so that all keys are
#: positive: the bits of positive floats order as the numbers do.
_FIXED = _LOG_C + _R * (_BETA - 1) + np.float32(64)
_SEEDS = _random.integers(1, 1 << 63, BANDS, np.uint64)
#: Buckets up to this size are compared in full.
SMALL_BUCKET = 8
#: Texts in a block of a larger one, and bins of the histograms that are compared there.
BLOCK_TEXTS, BINS = 500, 256
#: Shingles sampled at a time, few enough to stay in a processor's cache.
SAMPLED = 60_000


class Shingles:
    """Distinct shingles of each text of a block, with their frequency there; texts in order."""

    def __init__(self, block: pa.RecordBatch, power: int):
        grams, rows = [np.zeros(0, np.uint64)], [np.zeros(0, int)]
        for first, last, raw, bounds in slices(block.column("text")):
            words = Words(raw, bounds, SEPARATOR)
            found, ends = ngrams(words.hashes(), words.bounds, SHINGLE_WORDS)
            grams.append(found)
            rows.append(np.repeat(np.arange(first, last), np.diff(ends)))
        gram, row = np.concatenate(grams), np.concatenate(rows)
        # One sort by text and then shingle: the bits that number the texts go first.
        bits = max(1, len(block).bit_length())
        order = np.argsort(row.astype(np.uint64) << np.uint64(64 - bits) | gram >> np.uint64(bits))
        gram, row = gram[order], row[order]
        new = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (row[1:] != row[:-1]))) if len(gram) else np.zeros(0, int)
        self.times = np.diff(np.append(new, len(gram)))
        self.gram, self.row = gram[new], row[new]
        self.bounds = np.searchsorted(self.row, np.arange(len(block) + 1))
        self.cut = distinct(self.gram, power)

    def weights(self, totals: np.ndarray, n_docs: int) -> np.ndarray:
        # Totals are in the order of the block's distinct shingles. Asked for the places too, numpy sorts;
        # for the distinct values alone it fills a hash table, which takes ten times as long.
        _, at = np.unique(self.cut, return_inverse=True)
        seen = totals[at]
        rarity = 1 - np.log(np.maximum(seen, 1)) / np.log(max(n_docs, 2))
        return (self.times * (1 + IDF_SHARE * np.clip(rarity, 0, 1))).astype(np.float32)


def _count(block: pa.RecordBatch, power: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(Shingles(block, power).cut, return_counts=True)


def sample_bands(gram: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each text (stretch of shingles from one start to the next) and band."""
    out, log_weight = np.zeros((len(starts), BANDS), np.uint64), np.log(weight)
    for band in range(BANDS):
        draws, seed = mix(gram ^ _SEEDS[band]), np.zeros(len(starts), np.uint64)
        name = (draws >> np.uint64(8)).astype(np.uint32)
        for row in range(ROWS):
            at = (draws >> np.uint64(16 * row)).astype(np.uint16).astype(np.intp)
            r = _R.take(at)
            level = log_weight / r
            level += _BETA.take(at)
            np.floor(level, out=level)
            r *= level
            key = (_FIXED.take(at) - r).view(np.uint32)
            # The smallest key wins; the shingle and its level are what two texts must share.
            who = name ^ (level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1))
            won = np.minimum.reduceat(key.astype(np.uint64) << np.uint64(32) | who, starts)
            seed = mix(seed ^ (won & np.uint64(0xFFFFFFFF)) + np.uint64(row + 1))
        out[:, band] = seed + np.uint64(band)
    return out


def _signatures(power: int, n_docs: int):
    def sign(block: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        s = Shingles(block, power)
        weight = s.weights(totals, n_docs)
        some = np.flatnonzero(np.diff(s.bounds))
        bands, first = np.zeros((len(some), BANDS), np.uint64), 0
        while first < len(some):
            start = s.bounds[some[first]]
            last = max(first + 1, int(np.searchsorted(s.bounds[some], start + SAMPLED)))
            end = s.bounds[some[last - 1] + 1]
            bands[first:last] = sample_bands(s.gram[start:end], weight[start:end], s.bounds[some[first:last]] - start)
            first = last
        same = np.add.reduceat(mix(s.gram + s.times.astype(np.uint64)), s.bounds[some]) if len(some) else np.zeros(0, np.uint64)
        return pa.RecordBatch.from_arrays(
            [block.column("id").take(pa.array(some)), pa.array(same.view(np.int64)),
             pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel()))],
            ["id", "same", "bands"])
    return sign


def _sets(power: int, n_docs: int):
    """Shingles and weights of the wanted texts, packed."""
    def pack(block: pa.RecordBatch, totals: np.ndarray, wanted: pa.Array) -> pa.RecordBatch:
        s = Shingles(block, power)
        weight = s.weights(totals, n_docs)
        rows = np.flatnonzero(pc.is_in(block.column("id"), wanted).to_numpy(zero_copy_only=False))
        spans = [(s.bounds[r], s.bounds[r + 1]) for r in rows]
        bins = (s.gram >> np.uint64(16)).astype(int) % BINS
        return pa.RecordBatch.from_arrays(
            [block.column("id").take(pa.array(rows)),
             pa.array([(s.gram[a:b] >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes() for a, b in spans], pa.binary()),
             pa.array([weight[a:b].astype("<f4").tobytes() for a, b in spans], pa.binary()),
             pa.array([np.bincount(bins[a:b], weight[a:b], BINS).astype("<f4").tobytes() for a, b in spans], pa.binary()),
             pa.array([weight[a:b].sum(dtype=float) for a, b in spans], pa.float64())],
            ["id", "keys", "weights", "histogram", "weight"])
    return pack


def weighted_jaccard(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """Similarity of two packed sets; keys are sorted."""
    def unpack(keys: bytes) -> np.ndarray:
        out = np.zeros((len(keys) // 6, 8), np.uint8)
        out[:, :6] = np.frombuffer(keys, np.uint8).reshape(-1, 6)
        return out.view("<u8").ravel()
    x, y = unpack(a[0]), unpack(b[0])
    u, v = np.frombuffer(a[1], "<f4").astype(float), np.frombuffer(b[1], "<f4").astype(float)
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    shared = x[at] == y
    both = np.minimum(u[at[shared]], v[shared]).sum()
    return both / (u.sum() + v.sum() - both)


def _compare(batches):
    for batch in batches:
        a, b, ka, wa, kb, wb = (c.to_pylist() for c in batch.columns)
        found = [weighted_jaccard((p, q), (r, s)) for p, q, r, s in zip(ka, wa, kb, wb)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def _possible_links(threshold: float):
    """Pairs of two blocks, of different classes, whose histograms allow for a link."""
    def unpack(texts: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        histograms = np.frombuffer(b"".join(texts.field("histogram").to_pylist()), "<f4").reshape(-1, BINS)
        return texts.field("id"), texts.field("class_id").to_numpy(zero_copy_only=False), histograms

    def search(batches):
        for batch in batches:
            for xs, ys in zip(*batch.columns):
                (x_ids, x_class, x_bins), (y_ids, y_class, y_bins) = unpack(xs.values), unpack(ys.values)
                y_weight = y_bins.sum(1)
                for i, bins in enumerate(x_bins):
                    shared = np.minimum(y_bins, bins).sum(1)
                    # A little below the threshold, as sums of single precision are rounded.
                    may = shared >= (threshold - 1e-3) * (y_weight + bins.sum() - shared)
                    found = pa.array(np.flatnonzero(may & (y_class != x_class[i])))
                    if len(found):
                        yield pa.RecordBatch.from_arrays([x_ids.take(pa.array([i] * len(found))), y_ids.take(found)], ["x", "y"])
    return returns_memory(search)


def _pairs_across_classes(large: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (x, y) that share a large bucket, aren't in one class yet and may be similar enough.

    Only the texts outside the largest class of a bucket look for partners.
    Similar texts have similar weights, so blocks hold texts of one level of
    weight and meet those of the same and the neighbouring levels.
    """
    texts = (large.select("bucket", "n", "id").join(classes.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("class_id", F.coalesce("component", "id")))
    main = (texts.groupBy("bucket", "class_id").agg(F.count("*").alias("size"))
            .groupBy("bucket").agg(F.max_by("class_id", "size").alias("main"), F.count("*").alias("classes"))
            .where("classes > 1"))
    level = F.floor(F.log("weight") / float(np.log(1.001 / threshold)))
    slot = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK_TEXTS))
    blocks = (texts.join(main, "bucket").join(sets.select("id", "weight", "histogram"), "id")
              .groupBy("bucket", level.alias("level"), slot.alias("slot"), (F.col("class_id") != F.col("main")).alias("outside"))
              .agg(F.collect_list(F.struct("id", "class_id", "histogram")).alias("texts")))
    kind = large.schema["id"].dataType.simpleString()
    met = blocks.where("outside").alias("x").join(blocks.alias("y"), F.expr(
        "x.bucket = y.bucket AND abs(x.level - y.level) <= 1 AND "
        "(NOT y.outside OR struct(x.level, x.slot) <= struct(y.level, y.slot))"))
    return met.select(F.col("x.texts").alias("xs"), F.col("y.texts").alias("ys")).mapInArrow(
        _possible_links(threshold), f"x {kind}, y {kind}")


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates of every document.

    Returns id, class_id (the smallest id of its class) and class_size. Two
    texts are linked if the weighted Jaccard similarity of their shingles is at least
    `threshold`; a class is all that links connect. Words are compared without
    case and punctuation; a text of fewer than five words is one shingle.
    Texts without any word, null ones included, are classes of their own. An
    empty table gives an empty result.
    """
    run, kind = new_run_dir(spark, "near-duplicates"), docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    counted = CountedBlocks(spark, texts, _count, "shingles")
    n_docs = docs.count()
    signed = write_and_read(spark, counted.map(_signatures(counted.power, n_docs), f"id {kind}, same long, bands array<long>",
                                               keep_block=True), f"{run}/signed")
    # Texts with the same shingles: the one with the smallest id stands for all.
    stands = write_and_read(spark, signed.groupBy("same").agg(F.min(F.struct("id", "block", "bands")).alias("s"))
                            .select("same", "s.*"), f"{run}/stands")
    members = stands.select("id", "block", F.explode("bands").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.min_by("id", F.xxhash64("id", "bucket")).alias("other"),
                                            F.count("*").alias("n")).where("n > 1"))
    members = write_and_read(spark, members.join(shared, "bucket"), f"{run}/members")
    small, large = members.where(F.col("n") <= SMALL_BUCKET), members.where(F.col("n") > SMALL_BUCKET)
    pairs = (small.alias("x").join(small.alias("y"), F.expr("x.bucket = y.bucket AND x.id < y.id")).select("x.id", "y.id")
             .union(large.select("pivot", "id")).union(large.select("other", "id")).toDF("x", "y"))

    wanted = members.groupBy("block").agg(F.collect_set("id").alias("wanted"))
    sets = write_and_read(spark, counted.map(
        _sets(counted.power, n_docs), f"id {kind}, keys binary, weights binary, histogram binary, weight double", wanted=wanted), f"{run}/sets")
    left, right = (sets.select(F.col("id").alias(c), F.col("keys").alias(f"k{c}"), F.col("weights").alias(f"w{c}")) for c in "ab")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        once = pairs.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        compared = (once.join(right, "b").join(left, "a").select("a", "b", "ka", "wa", "kb", "wb")
                    .mapInArrow(returns_memory(_compare), f"a {kind}, b {kind}, similarity double"))
        return write_and_read(spark, compared.where(F.col("similarity") >= threshold).select("a", "b"), f"{run}/{name}")

    classes = components(spark, links(pairs, "links"), f"{run}/first-classes")
    more = links(_pairs_across_classes(large, classes, sets, threshold), "more-links")
    classes = components(spark, classes.toDF("a", "b").union(more), f"{run}/components")
    of_same = (stands.select("same", F.col("id").alias("node")).join(classes, "node", "left")
               .select("same", F.coalesce("component", "node").alias("class_id")))
    found = write_and_read(spark, signed.select("id", "same").join(of_same, "same").select("id", "class_id"), f"{run}/found")
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return (docs.select(F.col(id_col).alias("id")).join(found.join(sizes, "class_id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size")))
