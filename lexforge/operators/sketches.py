"""The first rows of every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, *,
                    tie_key: str, rank: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per group in ``order``, ranked from 1.

    Ranks first inside (group, hash of ``tie_key`` mod ``salt_buckets``) so that
    a group holding most rows is sorted by many tasks; only k rows per
    sub-group reach the final per-group ranking."""
    salt = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = (df.withColumn("_salt", salt).withColumn("_r1", F.row_number().over(w1))
           .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)
