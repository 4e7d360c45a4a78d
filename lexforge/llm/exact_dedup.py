"""Exact duplicates by content sort.

Rows are range-partitioned by sampled splitters over the normalised text, sorted
on disk where needed, and each row is compared in full with its neighbour.  Equal
texts are adjacent, so a group is a run, and its first row has the smallest id.
Splitters use the first characters, then a digest, then the id, so they stay short
for long texts, and a group of any size is dealt over several tasks.  Runs that
cross a partition border are joined from one summary row per border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexforge.llm.staging import staged
from lexforge.session import ensure_importable

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 32

_RUNS = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, part int, edge int"
_RUNS_ARROW = pa.schema([("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
                         ("kept", pa.bool_()), ("text_sha256", pa.string()), ("part", pa.int32()),
                         ("edge", pa.int32())])
_FIRST, _LAST = 1, 2


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each run of equal texts; only ids of the open run are held back."""
    part = TaskContext.get().partitionId()
    open_ids: list[pa.Array] = []
    last_text = digest = None
    edge = _FIRST

    def closed(extra: int) -> pa.RecordBatch:
        ids = pa.concat_arrays(open_ids)
        n = len(ids)
        kept = np.zeros(n, bool)
        kept[0] = True
        return pa.record_batch([ids, pa.repeat(ids[0], n), pa.repeat(pa.scalar(n, pa.int64()), n), pa.array(kept),
                                pa.repeat(digest, n), pa.repeat(pa.scalar(part, pa.int32()), n),
                                pa.repeat(pa.scalar(edge | extra, pa.int32()), n)], schema=_RUNS_ARROW)

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, texts, digests = batch.column(0), batch.column(1), batch.column(2)
        fresh = np.ones(n, bool)
        fresh[1:] = ~pc.equal(texts.slice(1), texts.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        fresh[0] = last_text is None or texts[0].as_py() != last_text
        starts = np.flatnonzero(fresh)
        last_text = texts[n - 1].as_py()
        if not len(starts):
            open_ids.append(ids)
            continue
        if starts[0]:
            open_ids.append(ids.slice(0, starts[0]))
        if open_ids:
            yield closed(0)
            edge = 0
        whole = starts[-1] - starts[0]
        if whole:
            lengths = np.diff(starts)
            firsts = np.repeat(starts[:-1], lengths)
            edges = np.zeros(whole, np.int32)
            edges[:lengths[0]] = edge
            edge = 0
            yield pa.record_batch([
                ids.slice(starts[0], whole), ids.take(pa.array(firsts)), pa.array(np.repeat(lengths, lengths), pa.int64()),
                pa.array(fresh[starts[0]:starts[-1]]), digests.slice(starts[0], whole).cast(pa.string()),
                pa.array(np.full(whole, part, np.int32)), pa.array(edges)], schema=_RUNS_ARROW)
        open_ids, digest = [ids.slice(starts[-1])], pa.scalar(digests[int(starts[-1])].as_py(), pa.string())
    if open_ids:
        yield closed(_LAST)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal once runs of white space are one space.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  A NULL text counts as empty.  The row with the smallest id
    stays; of repeated rows with that id one stays, and a NULL id stays only in a
    group without any other id.  Other columns of ``docs`` are ignored.  An empty
    table gives an empty result."""
    ensure_importable(docs.sparkSession)
    body = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), body.alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256)).withColumn("prefix", F.substring("body", 1, PREFIX_CHARS))
    order = [F.col("prefix"), F.col("digest"), F.asc_nulls_last("doc_id")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "body", "digest")
    runs = staged(ordered.mapInArrow(_runs, _RUNS), "equal-text-runs")

    # At most two rows for each partition: its first and its last run.
    ends = (runs.where("edge > 0").groupBy("part", "edge")
            .agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("n"),
                 F.first("text_sha256").alias("digest")).collect())
    chains: list[list] = []
    for end in sorted(ends, key=lambda r: (r.part, r.edge)):
        before = chains[-1][-1] if chains else None
        if before is not None and before.part < end.part and before.digest == end.digest:
            chains[-1].append(end)
        else:
            chains.append([end])
    joined = [(r.part, r.edge, c[0].keep_id, sum(x.n for x in c), i == 0)
              for c in chains if len(c) > 1 for i, r in enumerate(c)]
    fixes = docs.sparkSession.createDataFrame(
        joined, "part int, edge int, all_keep_id long, all_size long, leads boolean")
    return (runs.join(F.broadcast(fixes), ["part", "edge"], "left")
            .select("doc_id", F.when(F.col("leads").isNull(), F.col("keep_id")).otherwise(F.col("all_keep_id")).alias("keep_id"),
                    F.coalesce("all_size", "group_size").alias("group_size"),
                    (F.col("kept") & F.coalesce("leads", F.lit(True))).alias("kept"), "text_sha256"))
