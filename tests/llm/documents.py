"""Small documents made up for these tests, with every odd case, and the given tables."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in "ka lo mi ne ru sa to vu".split() for b in "ra sti bel don fu gim".split()]
#: Names that the operators use for themselves.
CLASHING = ["doc", "part", "line", "hash", "bucket", "score_", "blob", "twin", "edge", "rank", "length", "_key", "digest"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def odd_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    shared, base = prose(rng, 30), prose(rng, 120).split()
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one two"), (6, "One  TWO"), (7, "one\ttwo"), (None, "one two"),
        (None, None), (8, "é ßü 漢字 \U0001f600 naïve"), (9, "x" * 5000), (10, "ab " * 3000), (11, "a  b   c \n\n d\t\te   "),
        (12, prose(rng, 9000)), (13, shared), (14, "before " + shared + " after"), (14, "before " + shared + " after"),
        (15, shared + " " + shared), (16, "\x1c\x1d\x85 \xa0 　x  \xa0y")]
    for i in range(20, 60):  # near copies of each other
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(i, "the same text here for all of these") for i in range(60, 110)]
    rows += [(i, prose(rng, rng.randrange(1, 200))) for i in range(110, 160)]
    rng.shuffle(rows)
    return rows


def frame(spark: SparkSession, rows: list[tuple], partitions: int = 5) -> DataFrame:
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    full = [(i, text, f"site{n % 14}", *["?"] * len(CLASHING)) for n, (i, text) in enumerate(rows)]
    return spark.createDataFrame(full, schema).repartition(partitions)


def table_rows(folder: str) -> list[tuple[int | None, str | None]]:
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"])
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
