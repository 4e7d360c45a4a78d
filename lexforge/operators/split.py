"""Repeatable train / val / test assignment.

A row's split is a function of its key and the seed only: the key's 32-bit hash
modulo 10,000 is compared with the test and val thresholds.  Rows with equal keys
share a split, and adding or removing other rows never moves a row.  The
assignment is a narrow projection: no shuffle, no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexforge.functions.hashing import unit_hash, unit_hash_sql

BUCKETS = 10_000


def thresholds(test_ratio: float, val_ratio: float) -> tuple[int, int]:
    """Hash-bucket bounds: below the first is test, below the second val."""
    test_cut = round(BUCKETS * test_ratio)
    val_cut = test_cut + round(BUCKETS * (1 - test_ratio) * val_ratio)
    return test_cut, val_cut


def split_of(key: Column | str, seed: int = 42, test_ratio: float = 0.2, val_ratio: float = 0.2) -> Column:
    """The split name ('train', 'val' or 'test') of a key."""
    test_cut, val_cut = thresholds(test_ratio, val_ratio)
    b = unit_hash("split", key, seed) % BUCKETS
    return F.when(b < test_cut, "test").when(b < val_cut, "val").otherwise("train")


def split_of_sql(key_sql: str, seed: int = 42, test_ratio: float = 0.2, val_ratio: float = 0.2) -> str:
    """The same assignment as a DuckDB expression."""
    test_cut, val_cut = thresholds(test_ratio, val_ratio)
    b = f"({unit_hash_sql('split', key_sql, seed)} % {BUCKETS})"
    return f"CASE WHEN {b} < {test_cut} THEN 'test' WHEN {b} < {val_cut} THEN 'val' ELSE 'train' END"


def split_dataset(df: DataFrame, key: str = "text", *, seed: int = 42, test_ratio: float = 0.2,
                  val_ratio: float = 0.2, out: str = "split") -> DataFrame:
    """Add a ``split`` column from the hash of ``key`` (NULL counts as '')."""
    return df.withColumn(out, split_of(F.col(key), seed, test_ratio, val_ratio))
