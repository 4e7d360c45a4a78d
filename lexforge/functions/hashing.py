"""Repeatable 32-bit hashes used for splitting, shuffling and sampling.

``unit_hash(salt, key)`` is the first 32 bits of md5('<seed>:<salt>:<key>') as a
non-negative integer; a NULL key hashes like ''.  It depends only on its inputs,
so results never depend on partitioning, and the same value can be computed in
any SQL engine with md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 32


def unit_hash(salt: str, key: Column | str, seed: int = 42) -> Column:
    """32-bit md5 hash of ``key`` under ``salt`` and ``seed``, as bigint."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.coalesce(key_col.cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash_sql(salt: str, key_sql: str, seed: int = 42) -> str:
    """The same hash written for DuckDB SQL."""
    return (
        f"(('0x' || substr(md5('{seed}:{salt}:' || coalesce(CAST({key_sql} AS VARCHAR), '')), 1, 8))::BIGINT)"
    )
