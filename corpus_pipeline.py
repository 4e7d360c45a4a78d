"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  Stages take the session, the
documents and the folder of tables, and are written out between each other.  A NULL
text counts as empty where it is scored or packed and stays NULL elsewhere; an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge.llm import line_dedup, near_dedup, packing, quality, secret_scan
from lexforge.llm.queries import HELD_OUT, rank_file
from lexforge.llm.staging import staged
from lexforge.session import fresh_dir, table


# Columns added for a while; others of the documents may have any name.
SCORE, ROW = "_lexforge_score", "_lexforge_row"


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the new text where there is one."""
    return changed.select(*[F.char_length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = table(spark, sf_dir, "labels").where(~F.expr(HELD_OUT.format("doc_id")))
    model = quality.train_quality(docs, labels)
    return quality.score_quality(docs, model, score_col=SCORE).where(F.col(SCORE) >= quality.THRESHOLD).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share, but for their first occurrence."""
    return _same_columns(line_dedup.remove_boilerplate(docs), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, NULL ids last.

    Rows are told apart by a key of their own, as ids may be repeated or missing."""
    rows = staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_dedup.near_duplicates(rows, ROW).select(F.col("doc_id").alias(ROW), "component_id")
    members = staged(rows.select(ROW, "doc_id").join(groups, ROW), "duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW))
    kept = members.groupBy("component_id").agg(first[ROW].alias(ROW))
    # Written first, so that its size is known: while it is small no text is shuffled.
    dropped = staged(members.select(ROW).join(kept, ROW, "left_anti"), "dropped-rows")
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and keys in the text."""
    ledger = fresh_dir(spark, "secret-ledger")
    secret_scan.create_ledger(spark, ledger)
    return _same_columns(secret_scan.redact_secrets(docs, ledger), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in fixed-length training sequences."""
    return packing.pack_documents(docs, rank_file("byte_bpe_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("secret scan", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
