"""Count tokens in flat token files that have no index.

A file is token ids one after the other, each document followed by an end id.  Blocks of
all files are searched for that id at once.  Each block reports its document ends; a
prefix scan over one small row per block tells every block how many documents came
before it and where the last one ended, which completes documents that cross blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge.llm.staging import staged
from lexforge.session import ensure_importable
from lexforge.sources.files import filesystem

BLOCK_BYTES = 8 << 20


def count_tokens(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens of every document in the token files under ``path``.

    Returns one row per document: ``file, document`` (from 0 in each file), ``start``
    (tokens of the file before it), ``n_tokens`` (without the end id) and ``complete``,
    which is false for tokens after a file's last end id.  Consecutive end ids are empty
    documents; an empty file has none; bytes short of a whole id are left out."""
    ensure_importable(spark)
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size"))
    blocks = (files.where("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(step).cast("long"))).alias("at"))
              .repartition("file", "at"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, size, at in frame.itertuples(index=False):
                fs, name = filesystem(file)
                with fs.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(min(step, size - at) * width, at * width), dtype)
                yield pd.DataFrame({"file": [file], "size": [size], "at": [at], "ends": [np.flatnonzero(ids == end_id) + at]})

    found = staged(blocks.mapInPandas(search, "file string, size long, at long, ends array<long>"), "document-ends")
    earlier = "OVER (PARTITION BY file ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    scan = found.select("file", "at", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last")).select(
        "file", "at", F.expr(f"coalesce(sum(n) {earlier}, 0)").alias("before"), F.expr(f"coalesce(max(last) {earlier}, -1)").alias("previous"))
    whole = (found.join(scan, ["file", "at"])
             .select("file", "before", F.concat(F.array("previous"), "ends").alias("cuts"), F.posexplode("ends").alias("i", "end"))
             .select("file", (F.col("before") + F.col("i")).alias("document"), (F.get("cuts", F.col("i")) + 1).alias("start"),
                     (F.col("end") - F.get("cuts", F.col("i")) - 1).alias("n_tokens"), F.lit(True).alias("complete")))
    rest = (found.groupBy("file").agg(F.max("size").alias("size"), F.sum(F.size("ends")).alias("document"),
                                      F.coalesce(F.max(F.get("ends", F.size("ends") - 1)), F.lit(-1)).alias("last"))
            .where("last < size - 1")
            .select("file", "document", (F.col("last") + 1).alias("start"), (F.col("size") - F.col("last") - 1).alias("n_tokens"), F.lit(False).alias("complete")))
    return whole.unionByName(rest)
