"""The corpus operators, applied to the stored tables with production settings.

Every function takes a session and the folder that holds documents, labels,
benchmark and pages, works on whole tables and whole texts, and returns one
row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changejoin.config import new_run_dir
from changejoin.llm import (byte_bpe, digest_index, fill_middle, impact_search, kd_shards, language_id,
                            near_dedup, ngram_lm, personal_data, toxicity, warc_bundles)

SHARDS = 40
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """The part of 0 to parts - 1 that a row belongs to, from its id alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def tokenizer_ranks(path: str | None = None) -> dict[bytes, int]:
    """Ranks from a file, or else from the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return kd_shards.kd_shards(spark, read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, white space aside, from a new digest index."""
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return index.add(read(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts, a digest of the base spans, and all spans."""
    found = personal_data.personal_data(spark, read(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in personal_data.BASE], F.sha2("base", 256).alias("base_sha256"), "spans")


def corpus_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of the corpus."""
    held_out = fold(10) == 0
    scored = ngram_lm.language_model_scores(spark, read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    docs, held_out = read(spark, data_dir, "documents"), fold(4) == 2
    found = language_id.identify_languages(spark, docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return near_dedup.near_duplicates(spark, read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of what they decode to."""
    ranks = tokenizer_ranks()
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(read(spark, data_dir, "documents"), ranks), ranks)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    held_out = fold(4) == 2
    scored = toxicity.toxicity_scores(spark, read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to archives and read back, with its place there."""
    pages, path = read(spark, data_dir, "pages"), new_run_dir(spark, "archives")
    warc_bundles.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc_bundles.read_archives(spark, path).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind),
        "bundle", "frame_offset", "frame_bytes", "record_offset", "record_bytes")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, and digests of the text made and taken apart again."""
    cut = fill_middle.fill_in_middle(read(spark, data_dir, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of the highest inner product with every twentieth one, over components in steps of 1/64."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", impact_search.scaled_components(F.col("embedding")).alias("vector"))
    return impact_search.top_k(spark, vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
