"""Helpers shared by operators: bounded collection and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small fitted tables (word lists, label tables, vocabularies) are brought to
# the driver or broadcast only up to this many rows.
MAX_SMALL_TABLE_ROWS = 2_000_000


class TooLargeError(ValueError):
    """A table expected to be small exceeded its bound."""


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect at most ``limit`` rows; fail rather than pull an unbounded table."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"{what} has more than {limit} rows; it is not a small table")
    return rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", *, small_rows: int | None,
               limit: int = MAX_SMALL_TABLE_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count
    is known and within ``limit``; otherwise a shuffle join, which adaptive
    execution may still turn into a broadcast at run time."""
    if small_rows is not None and small_rows <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
