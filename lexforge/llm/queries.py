"""Named jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge.llm import (
    alignment, bpe, collocations, exact_dedup, line_dedup, near_dedup, packing, quality, repeated_passages, secret_scan, sharding,
    vector_graph)
from lexforge.session import fresh_dir, table
from lexforge.sources.files import read_bytes

NEAR_SHINGLE_WORDS, NEAR_THRESHOLD = 3, 0.85
NEAREST = 20
HELD_OUT = "crc32(CAST(CAST({} AS STRING) AS BINARY)) % 4 = 2"


def rank_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    data = read_bytes(path)
    if data is None:
        raise FileNotFoundError(path)
    return data


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, white space aside."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return bpe.encode_documents(table(spark, data_dir, "documents"), rank_file("byte_bpe_multi_50k.tiktoken"), keep_ids=False)


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_dedup.remove_boilerplate(table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.expr(HELD_OUT.format("doc_id"))
    model = quality.train_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_graph.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), NEAREST)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in fixed-length training sequences."""
    return packing.pack_documents(table(spark, data_dir, "documents"), rank_file("byte_bpe_50k.tiktoken"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stays once repeated passages are gone."""
    return repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents"), keep_text=False)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and keys in every document."""
    ledger = fresh_dir(spark, "secret-ledger")
    secret_scan.create_ledger(spark, ledger)
    found = secret_scan.scan_secrets(table(spark, data_dir, "documents"), ledger)
    spans = secret_scan.span_list(F.col("spans"))
    return found.select("doc_id", *[secret_scan.count_of(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=NEAR_SHINGLE_WORDS, threshold=NEAR_THRESHOLD)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return alignment.align_documents(table(spark, data_dir, "documents"), rank_file("byte_bpe_50k.tiktoken"), rank_file("piece_bpe_32k.model"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, with shards of nearly equal size."""
    slot_map = fresh_dir(spark, "slot-map")
    sharding.create_map(spark, slot_map)
    return sharding.shard_records(table(spark, data_dir, "documents"), slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return collocations.collocations(table(spark, data_dir, "documents"))
