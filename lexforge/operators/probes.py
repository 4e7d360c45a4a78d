"""Counting records that contain each of many patterns as a subsequence.

Pairing every probe with every record would be a cross join.  Instead the probe
table, which is small, is compiled into one linear-time regex test per probe,
and each record is scanned once per group of probes.  Its matches are one bit each,
so what is shuffled to count repeated records once does not grow with the number of
matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexforge.functions.text import is_subsequence
from lexforge.operators.common import collect_bounded

# Probes compiled into one projection; larger probe tables take several scans.
PROBES_PER_PASS = 256
BITS = 63
MAX_PROBES = 100_000


def probe_match_counts(records: DataFrame, probes: DataFrame, *, text: str = "text",
                       key: str = "rec_id") -> DataFrame:
    """(probe_id, pattern, matched_records) for every probe, zeros included."""
    rows = collect_bounded(probes.select("probe_id", "pattern"), MAX_PROBES, "probe table")
    rows = sorted(rows, key=lambda r: r["probe_id"])
    spark = records.sparkSession
    base = records.select(key, text).where(F.col(key).isNotNull() & F.col(text).isNotNull())
    counts = []
    for start in range(0, len(rows), PROBES_PER_PASS):
        chunk = [r for r in rows[start:start + PROBES_PER_PASS] if r["pattern"] is not None]
        words = [chunk[n:n + BITS] for n in range(0, len(chunk), BITS)]
        if not words:
            continue
        bits = [F.aggregate(F.array(*[is_subsequence(F.col(text), r["pattern"]).cast("long") for r in word]),
                            F.lit(0).cast("long"), lambda done, bit: F.shiftleft(done, 1) + bit).alias(f"_m{n}")
                for n, word in enumerate(words)]
        found = base.select(key, *bits).groupBy(key).agg(*[F.bit_or(f"_m{n}").alias(f"_m{n}") for n in range(len(words))])
        sums = found.agg(*[F.sum(F.getbit(f"_m{n}", F.lit(len(word) - 1 - at))).alias(f"{n} {at}")
                           for n, word in enumerate(words) for at in range(len(word))]).first()
        counts += zip((r["probe_id"] for r in chunk), (n or 0 for n in sums))
    found_of = dict(counts)
    return spark.createDataFrame([(r["probe_id"], r["pattern"], found_of.get(r["probe_id"], 0)) for r in rows],
                                 "probe_id bigint, pattern string, matched_records bigint")
