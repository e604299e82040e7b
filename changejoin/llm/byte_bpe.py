"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by a pattern; each piece starts as its bytes, and
the adjacent pair whose joined bytes have the smallest rank is merged until no
pair is in the vocabulary. Spark cuts the pieces. Pieces repeat a lot, so
every batch folds the merges over its distinct pieces, all pieces of one
length together, and puts the texts' ids together from the results. Decoding
joins the bytes of each id.

Nothing is shuffled; the rank map, a fixed file of about a megabyte, goes to
the tasks with the code.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changejoin.llm.text_arrays import returns_memory

#: The split pattern that rank files of this kind are made for; \s as Unicode has it.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer pieces are merged one by one with a heap, which takes n log n steps.
SHORT_PIECE = 48
#: Pieces or ids that are put together at a time, to bound memory.
SLICE = 200_000
NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: base64 of the token's bytes and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class Ragged:
    """Rows of different lengths in one flat array."""

    def __init__(self, flat: np.ndarray, counts: np.ndarray):
        self.flat, self.counts = flat, counts
        self.starts = np.cumsum(counts) - counts

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen rows, joined, and the length of each."""
        counts = self.counts[rows]
        ends = np.cumsum(counts)
        at = np.repeat(self.starts[rows] - (ends - counts), counts)
        at += np.arange(len(at))
        return self.flat[at], counts

    def join(self, rows: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """For each stretch of `rows` between two bounds, the bytes of its rows."""
        out, first = [], 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE, "right")) - 1)
            flat, counts = self.take(rows[bounds[first]:bounds[last]])
            ends = np.concatenate([[0], np.cumsum(counts)])[bounds[first:last + 1] - bounds[first]]
            raw, size = memoryview(flat.tobytes()), flat.itemsize
            out += [bytes(raw[a * size:b * size]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            first = last
        return out


class PairMerger:
    """Folds ranked merges over pieces of text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
                      if t[:i] in ranks and t[i:] in ranks}
        self.keys = np.fromiter(sorted(self.pairs), np.int64, len(self.pairs))
        self.merged = np.array([self.pairs[k] for k in self.keys.tolist()], np.int64)
        # A piece that is a token is that token, even if no merges lead there.
        self.whole = {}
        tokens = pa.array(ranks, pa.binary())
        alone = self.encode(tokens)
        self.whole = {t: r for (t, r), n in zip(ranks.items(), alone.counts.tolist()) if n > 1}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NO_PAIR)

    def _fold(self, raw: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces of one length, a merge of each at a time; (rows, ids) as they end."""
        ids, row, out = self.of_byte[raw], np.arange(len(raw)), []
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        while len(row):
            if rank.shape[1] == 0:
                return out + [(row, ids)]
            at = rank.argmin(1)
            best = rank[np.arange(len(row)), at]
            if (ended := best == NO_PAIR).any():
                out.append((row[ended], ids[ended]))
                ids, rank, row, at, best = ids[~ended], rank[~ended], row[~ended], at[~ended], best[~ended]
            n, width = ids.shape
            here = np.arange(n)
            ids[here, at] = best
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(n, width - 1)
            rank = rank[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
            # Only the pairs on either side of the merged one have changed.
            for changed, pair in ((at > 0, at - 1), (at < width - 2, at)):
                r, p = here[changed], pair[changed]
                rank[r, p] = self._rank(ids[r, p], ids[r, p + 1])
        return out

    def _fold_long(self, piece: np.ndarray) -> np.ndarray:
        """The same merges for one long piece: the smallest rank first, leftmost among equals."""
        ids = self.of_byte[piece].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda i: self.pairs.get(ids[i] << 32 | ids[after[i]]) if after[i] < len(ids) else None
        heap = [(r, i) for i in range(len(ids) - 1) if (r := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] is None or pair(i) != rank:  # the pair has changed since
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, None, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := pair(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return np.array([i for i in ids if i is not None], np.int64)

    def encode(self, pieces: pa.Array) -> Ragged:
        """The ids of each piece of a binary array."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
        raw, lengths = np.frombuffer(pieces.buffers()[2] or b"", np.uint8), np.diff(offsets)
        done = []
        if self.whole:
            known = pa.array(self.whole, pa.binary())
            at = pc.fill_null(pc.index_in(pieces, known), -1).to_numpy(zero_copy_only=False)
            if len(rows := np.flatnonzero(at >= 0)):
                done.append((rows, np.array([*self.whole.values()])[at[rows]][:, None]))
                lengths[rows] = 0
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            if length > SHORT_PIECE:
                done += [(rows[i:i + 1], self._fold_long(raw[offsets[r]:offsets[r + 1]])[None]) for i, r in enumerate(rows)]
            elif length:
                done += [(rows[r], ids) for r, ids in self._fold(raw[offsets[rows][:, None] + np.arange(length)])]
        counts = np.zeros(len(pieces), np.int64)
        for rows, ids in done:
            counts[rows] = ids.shape[1]
        out = Ragged(np.zeros(counts.sum(), "<u4"), counts)
        for rows, ids in done:
            out.flat[out.starts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return out


def _encoder(ranks: dict[bytes, int]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(ranks)
        for batch in batches:
            pieces = batch.column(1)
            distinct = pieces.flatten().dictionary_encode()
            ids = merger.encode(distinct.dictionary.cast(pa.binary()))
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
            texts = ids.join(distinct.indices.to_numpy(), bounds.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["id", "ids"])
    return returns_memory(encode)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text: id, n_tokens and token_ids.

    token_ids holds little-endian unsigned 32-bit integers. Strings that name
    special tokens are ordinary text. A null text counts as empty and has no
    ids; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(
        F.coalesce(F.col(text_col), F.lit("")), F.lit(pattern), F.lit(0)).alias("pieces"))
    return (rows.mapInArrow(_encoder(ranks), f"id {rows.schema['id'].dataType.simpleString()}, ids binary")
            .select(F.col("id").alias(id_col), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.col("ids").alias("token_ids")))


def _decoder(ranks: dict[bytes, int]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.values(), default=0) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        pieces = Ragged(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens]))
        for batch in batches:
            ids = batch.column(2).to_pylist()
            bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int64)
            texts = pieces.join(np.frombuffer(b"".join(ids), "<u4"), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["id", "n_tokens", "ids", "bytes"])
    return returns_memory(decode)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the UTF-8 bytes that the ids of each row stand for, to what encode_texts returns."""
    id_col = encoded.columns[0]
    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col), "n_tokens", "token_ids")
            .mapInArrow(_decoder(ranks), f"id {kind}, n_tokens long, ids binary, bytes binary")
            .select(F.col("id").alias(id_col), "n_tokens", F.col("ids").alias("token_ids"),
                    F.col("bytes").alias("decoded")))
