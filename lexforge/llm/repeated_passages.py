"""Remove passages that occur earlier in the corpus, by fixed-block anchors.

Each document is cut into non-overlapping blocks of half a window; any repeat as long
as a window holds one of the earlier text's blocks whole.  So the blocks are the index,
every rolling block of every document is a probe, and only windows around a hit can be
repeats.  A hit is extended word by word in both directions: every window that holds it
is compared with its earliest occurrence, and adjoining repeated windows make up the
maximal repeat.

Index and hits are Bloom filters of fixed size, so what is broadcast never grows.  False
hits cost time only: windows are always compared by their own 64-bit hashes.  On a corpus
that fills the filter, raise ``filter_words``; otherwise more windows are shuffled.
Within a slice of documents all but the first occurrence of a window are settled at
once, so a passage in a third of all documents is a few rows in the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexforge.llm.word_hashes import Words, text_slices, word_hashes
from lexforge.session import ensure_importable

WINDOW = 20
FILTER_WORDS = 1 << 22  # of 64 bits: 32 MB
SLICES = 256
_MAX_LONG = (1 << 63) - 1


def _cells(hashes: np.ndarray, filter_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's word in the filter and its five bits there."""
    one, bits = np.uint64(1), np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18, 24):
        bits |= one << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) % np.uint64(filter_words)).astype(np.int64), bits


def holds(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash was added; a few others seem so too."""
    cell, bits = _cells(hashes, len(filter_))
    return filter_[cell] & bits == bits


def _by_slice(hashes: np.ndarray, twice: np.ndarray, filter_words: int) -> pa.RecordBatch:
    """Filter entries by slice of the filter, as bytes."""
    width, rows = filter_words // SLICES, []
    for kind, values in (("once", hashes), ("twice", twice)):
        cell = _cells(values, filter_words)[0]
        order = np.argsort(cell, kind="stable")
        cuts = np.searchsorted(cell[order], np.arange(SLICES + 1) * width)
        rows += [(i, kind, values[order[a:b]].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.binary()))],
                           names=["slice", "kind", "hashes"])


def _gathered(entries: DataFrame, filter_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of what was entered at all, and of what was entered more than once."""
    width = filter_words // SLICES

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i, kind, data in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = filters.setdefault(i, (np.zeros(width, np.uint64), np.zeros(width, np.uint64)))
                cell, bits = _cells(np.frombuffer(data, np.uint64), filter_words)
                cell -= i * width
                if kind == "once":
                    again = once[cell] & bits == bits
                    np.bitwise_or.at(twice, cell[again], bits[again])
                    np.bitwise_or.at(once, cell, bits)
                else:
                    np.bitwise_or.at(twice, cell, bits)
        for i, (once, twice) in filters.items():
            yield pa.record_batch([pa.array([i], pa.int32()), pa.array([once.tobytes()]), pa.array([twice.tobytes()])],
                                  names=["slice", "once", "twice"])

    once, twice = np.zeros(filter_words, np.uint64), np.zeros(filter_words, np.uint64)
    for row in entries.repartition("slice").mapInArrow(fill, "slice int, once binary, twice binary").toLocalIterator():
        at = slice(row.slice * width, (row.slice + 1) * width)
        once[at], twice[at] = np.frombuffer(row.once, np.uint64), np.frombuffer(row.twice, np.uint64)
    return once, twice


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every rolling block, and whether it is one of the index: -1 for none in the document."""
    hashes, whole = words.windows(size), words.starts_whole(size)
    kind = np.where(whole, (words.positions()[:len(hashes)] % size == 0).astype(np.int8), np.int8(-1))
    return hashes, kind


def _first_of_each(hashes: np.ndarray, doc: np.ndarray, twin: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of each hash's earliest window, and of the later ones."""
    order = np.lexsort((at, twin, doc, hashes))
    h, d, t, p = hashes[order], doc[order], twin[order], at[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    later = (d != d[lead]) | (t != t[lead]) | (p != p[lead])
    return order[new], order[later]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             filter_words: int = FILTER_WORDS, keep_text: bool = True) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words that also start earlier.

    Earlier is a smaller id, or the same document and an earlier word.  Words are runs
    of characters other than ASCII white space, compared as they are.  Returns one row
    per input row: ``doc_id, n_words, n_removed, kept_sha256`` and, with ``keep_text``,
    ``text``, the words that stay, joined by one space.  A NULL text has no words.  A
    NULL id comes last.  Rows equal in id and text count as one document and get the
    same result.  Other columns are ignored; an empty table gives an empty result."""
    spark, anchor = docs.sparkSession, window // 2
    ensure_importable(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_LONG)).alias("doc"),
                       F.hash(text_col).alias("twin"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed, texts = rows.select("doc", "twin", "text"), rows.select("text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 0):
            hashes, kind = _blocks(word_hashes(part.column(0)), anchor)
            found, counts = np.unique(hashes[kind == 1], return_counts=True)
            yield _by_slice(found, found[counts > 1], filter_words)

    blocks, repeated = _gathered(texts.mapInArrow(index, "slice int, kind string, hashes binary"), filter_words)
    known_blocks = spark.sparkContext.broadcast(blocks)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 0):
            hashes, kind = _blocks(word_hashes(part.column(0)), anchor)
            rolling = hashes[kind == 0]
            yield _by_slice(np.unique(rolling[holds(known_blocks.value, rolling)]), np.empty(0, np.uint64), filter_words)

    hits, _ = _gathered(texts.mapInArrow(probe, "slice int, kind string, hashes binary"), filter_words)
    known_hits = spark.sparkContext.broadcast(hits | repeated)

    def extend(settled: bool):
        """Windows around hits: those still open, or runs of those with an earlier one in the same slice."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, 2):
                words = word_hashes(part.column(2))
                hashes, kind = _blocks(words, anchor)
                hit = np.append(0, np.cumsum((kind >= 0) & holds(known_hits.value, hashes)))
                whole = words.starts_whole(window)
                near = np.flatnonzero(whole & (hit[window - anchor + 1:][:len(whole)] > hit[:len(whole)]))
                of = words.documents()[near]
                doc, twin = (part.column(i).to_numpy()[of] for i in (0, 1))
                at, found = words.positions()[near], words.windows(window)[near]
                first, later = _first_of_each(found, doc, twin, at)
                if settled:
                    later.sort()
                    d, t, p = doc[later], twin[later], at[later]
                    breaks = np.flatnonzero((np.diff(near[later]) != 1) | (np.diff(of[later]) != 0)) + 1 if len(later) else []
                    starts = np.append(0, breaks).astype(int)[:len(later)]
                    ends = np.append(breaks, len(later)).astype(int)[:len(starts)] - 1
                    columns = [d[starts], t[starts], p[starts].astype(np.int32), p[ends].astype(np.int32)]
                    yield pa.record_batch(columns, names=["doc", "twin", "first", "last"])
                else:
                    yield pa.record_batch([found[first].view(np.int64), doc[first], twin[first], at[first].astype(np.int32)],
                                          names=["found", "doc", "twin", "at"])
        return run

    windows = keyed.mapInArrow(extend(False), "found long, doc long, twin int, at int")
    place = F.struct("doc", "twin", "at")
    later = (windows.withColumn("earliest", F.first(place).over(Window.partitionBy("found").orderBy("doc", "twin", "at")))
             .where(place != F.col("earliest")).select("doc", "twin", F.col("at").alias("first"), F.col("at").alias("last")))
    settled = keyed.mapInArrow(extend(True), "doc long, twin int, first int, last int")
    spans = later.unionByName(settled).groupBy("doc", "twin").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
              ("kept_sha256", pa.string())] + [("text", pa.string())] * keep_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            out = []
            for doc_id, text, firsts, lasts in zip(part.column(0).to_pylist(), part.column(1), part.column(2), part.column(3)):
                words = text.as_py().encode().split()
                n = len(words)
                if firsts.is_valid:
                    depth = np.zeros(n + 1, np.int64)
                    np.add.at(depth, firsts.values.to_numpy(), 1)
                    np.add.at(depth, lasts.values.to_numpy() + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:n]) == 0)]
                kept = b" ".join(words)
                out.append((doc_id, n, n - len(words), hashlib.sha256(kept).hexdigest()) + (kept.decode(),) * keep_text)
            yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*out), fields)], schema=pa.schema(fields))

    return (rows.join(spans, ["doc", "twin"], "left").select("doc_id", "text", "firsts", "lasts")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text))
