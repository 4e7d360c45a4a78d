"""Intermediate tables and skew-safe joins shared by the operators here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexforge.session import staged

__all__ = ["salted_join", "staged"]
SALTS = 16


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str], spread: Column, how: str = "inner",
                salts: int = SALTS) -> DataFrame:
    """Join a skewed ``left`` with a ``right`` that has one row per key.

    Rows of one hot key in ``left`` are spread over ``salts`` tasks by ``spread``;
    ``right`` is repeated once per salt."""
    dealt = left.withColumn("_lexforge_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = right.withColumn("_lexforge_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [*keys, "_lexforge_salt"], how).drop("_lexforge_salt")
