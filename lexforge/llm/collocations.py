"""Phrases whose words occur together more often than apart.

Only the longest windows are counted: each word with the four that follow it, padded where
its piece of text ends.  Sums over shorter and shorter beginnings of these windows (ROLLUP)
then give the counts of all shorter phrases, single words and the total.

Nearly all long windows are rare, and would be shuffled for nothing.  A phrase can't be
frequent if a shorter one in it isn't, so a window also ends where it would hold a rare
word, pair, or longer run.  Which runs are frequent is summed from hashes, size by size:
each batch of texts sends out every run that is still open once, and gets back those that
are frequent.  Hashes that collide keep something rare, and don't change any count.

Many tasks hold the same windows.  Their counts are therefore summed in groups, and a
window becomes a row only once it has its count over all texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexforge.llm.staging import salted_join, staged
from lexforge.llm.word_hashes import mixed, text_slices
from lexforge.session import ensure_importable

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
BATCH_BYTES = 12 << 20
RANGE_WORDS = 2_000_000  # words whose runs are summed in one group
HELD_WINDOWS = 500_000  # windows that a task keeps to sum them

_WORD, _GAP, _BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)
_COLUMNS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of ``texts``, and each word as its place there from 1, with a 0 between pieces."""
    data = np.frombuffer("\n".join(texts).encode(), np.uint8)
    kind = _KIND[data]
    inside = kind == _WORD
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts = np.flatnonzero(edge == 1)
    offsets = np.append(0, np.cumsum(np.flatnonzero(edge == -1) - starts))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])]).dictionary_encode()
    piece = np.cumsum(kind == _BREAK)[starts] if len(starts) else starts
    places = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    codes = np.zeros(int(places[-1]) + 1 if len(places) else 0, np.int32)
    codes[places] = words.indices.to_numpy() + 1
    return words.dictionary, codes


def word_keys(lang: str, words: pa.Array) -> np.ndarray:
    """A hash for each distinct word, after a 0 that stands for none."""
    seed = zlib.crc32(lang.encode())
    return np.array([0, *(xxhash.xxh3_64_intdigest(w.as_buffer(), seed) | 1 for w in words)], np.uint64)


def ahead(codes: np.ndarray, i: int) -> np.ndarray:
    """The code ``i`` places after each one, 0 beyond the end."""
    return np.append(codes[i:], np.zeros(min(i, len(codes)), codes.dtype))


def run_keys(own: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for the run of ``size`` words that starts at each place; 0 where it is cut short."""
    total, whole = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for i in range(size):
        word = own[ahead(codes, i)]
        total, whole = total * _STEP + word, whole & (word > 0)
    return np.where(whole, mixed(total), np.uint64(0))


_BATCH = pa.schema([("batch", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("words", pa.list_(pa.string())), ("codes", pa.list_(pa.int32()))])


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language in each batch of rows (lang, text)."""
    number = TaskContext.get().partitionId() << 32
    for part in text_slices(batches, 1, BATCH_BYTES):
        for lang in pc.unique(part.column(0)):
            words, codes = split_words(part.filter(pc.equal(part.column(0), lang)).column(1).to_pylist())
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(
                ([number], [lang.as_py()], [np.count_nonzero(codes)], [words.to_pylist()], [codes]), _BATCH)], schema=_BATCH)
            number += 1


def _batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield row, row["words"].values, row["codes"].values.to_numpy()


def _asked(size: int, ranges: int, most: int):
    """Each batch's distinct runs of ``size`` words with their counts, cut at even steps of the hash; with pairs, also its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, codes in _batch_rows(batches):
            own = word_keys(row["lang"].as_py(), words)
            runs = run_keys(own, codes, size)
            keys, times = np.unique(runs[runs != 0], return_counts=True)
            if size == 2:
                keys, times = np.append(keys, own[1:]), np.append(times, np.bincount(codes, minlength=len(own))[1:])
                order = np.argsort(keys)
                keys, times = keys[order], times[order]
            cuts = np.linspace(0, 2.0 ** 64, ranges + 1)[1:-1].astype(np.uint64)
            at = np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]])
            some = np.flatnonzero(np.diff(at))
            offsets = pa.array(np.append(at[some], len(keys)), pa.int32())
            yield pa.record_batch([pa.array(some, pa.int32()), pa.array(np.full(len(some), row["batch"].as_py())),
                                   pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
                                   pa.ListArray.from_arrays(offsets, np.minimum(times, most).astype(np.int32))], names=["range", "batch", "keys", "times"])
    return run


def _frequent(least: int):
    """Those keys of each batch that reach ``least`` over all batches."""
    def run(table: pa.Table) -> pa.Table:
        lists = table["keys"].combine_chunks()
        keys, times = lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy()
        distinct, place = np.unique(keys, return_inverse=True)
        kept = np.bincount(place, times, len(distinct))[place] >= least
        batch = np.repeat(np.arange(len(table)), pc.list_value_length(lists).to_numpy())[kept]
        offsets = pa.array(np.searchsorted(batch, np.arange(len(table) + 1)), pa.int32())
        return pa.table({"batch": table["batch"], "keys": pa.ListArray.from_arrays(offsets, keys[kept])})
    return run


def _narrowed(size: int):
    """Close the windows that can't grow to ``size`` words, and keep the text that the others need.

    Closed windows are codes of size - 1 words each, one after the other, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, codes in _batch_rows(batches):
            frequent = row["keys"].values.to_numpy().view(np.uint64) if row["keys"].is_valid else np.empty(0, np.uint64)
            own = word_keys(row["lang"].as_py(), words)
            if size == 2:
                codes = np.where(np.isin(own, frequent)[codes], codes, 0)
            grows = np.isin(run_keys(own, codes, size), frequent)
            closed, times = _counted_runs(codes, size - 1, ~grows)
            # Text from the first to the last growing window of each stretch, and a 0.
            place = np.flatnonzero(grows)
            length = np.where(np.diff(place, append=-1) == 1, 1, size + 1)
            step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            kept = np.where(step < size, codes[np.minimum(np.repeat(place, length) + step, len(codes) - 1)] if len(place) else 0, 0)
            yield _open_row(row, words, kept, closed, times)
    return run


def _counted_runs(codes: np.ndarray, size: int, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct whole runs of ``size`` codes that start at ``where``, and how often each does."""
    names = _COLUMNS[:size]
    runs = np.column_stack([ahead(codes, i) for i in range(size)])
    runs = runs[where & (runs > 0).all(axis=1)]
    counted = pa.table(dict(zip(names, runs.T))).group_by(names, use_threads=False).aggregate([([], "count_all")])
    return np.column_stack([counted[c].to_numpy() for c in names]).ravel(), counted["count_all"].to_numpy()


_OPEN = pa.schema([*[_BATCH.field(c) for c in ("batch", "lang", "words", "codes")], ("closed", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])
_OPEN_SQL = "batch long, lang string, words array<string>, codes array<int>, closed array<int>, times array<long>"


def _open_row(row: dict, words: pa.Array, codes: np.ndarray, closed: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """A batch with those of its words that are still in use."""
    used = np.union1d(codes, closed)
    used = used[used > 0]
    codes, closed = (np.where(c > 0, np.searchsorted(used, c) + 1, 0) for c in (codes, closed))
    words = pc.take(words, pa.array(used - 1))
    values = [row["batch"].as_py()], [row["lang"].as_py()], pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), [codes], [closed], [times]
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(values, _OPEN)], schema=_OPEN)


def _longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close all windows that have the greatest size."""
    for row, words, codes in _batch_rows(batches):
        yield _open_row(row, words, codes[:0], *_counted_runs(codes, MAX_WORDS, np.ones(len(codes), bool)))


_WINDOW = pa.schema([*[(c, pa.string()) for c in ["lang", *_COLUMNS]], ("n", pa.int64())])
_WINDOW_SQL = ", ".join(f"{c} string" for c in ["lang", *_COLUMNS]) + ", n long"


def _summed(tables: list[pa.Table]) -> pa.Table:
    names = _WINDOW.names[:-1]
    return pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([("n", "sum")]).rename_columns(_WINDOW.names)


def _dealt(windows: pa.Table, ranges: int) -> pa.RecordBatch:
    """One row for each group, with its windows as a list for each column."""
    total = np.zeros(len(windows), np.uint64)
    for name in _COLUMNS:
        column = windows[name].combine_chunks().dictionary_encode()
        total = total * _STEP + word_keys("", column.dictionary)[1:][column.indices.to_numpy()]
    group = (mixed(total) % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    some, starts = np.unique(group[order], return_index=True)
    offsets = pa.array(np.append(starts, len(group)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, c.combine_chunks()) for c in windows.take(pa.array(order)).columns]
    return pa.record_batch([pa.array(some, pa.int32()), *lists], names=["range", *_WINDOW.names])


def _windows(ranges: int):
    """Closed windows as columns w1 to w5, padded with '', summed over all batches of a task and dealt to groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for i in range(len(batch)):
                words, closed, times = (batch.column(c)[i].values for c in ("words", "closed", "times"))
                codes = closed.to_numpy().reshape(len(times), -1) if len(times) else np.empty((0, 0), np.int32)
                columns = [pc.take(words, pa.array(c - 1)) for c in codes.T]
                columns += [pa.array([""] * len(times), pa.string())] * (MAX_WORDS - len(columns))
                held.append(pa.table([pa.array([batch.column("lang")[i].as_py()] * len(times), pa.string()), *columns, times], _WINDOW.names))
                if sum(map(len, held)) > HELD_WINDOWS:
                    held = [_summed(held)]
                    if len(held[0]) > HELD_WINDOWS // 2:
                        yield _dealt(held.pop(), ranges)
        if held:
            yield _dealt(_summed(held), ranges)
    return run


def _window_sums(table: pa.Table) -> pa.Table:
    """The windows of one group with their counts over all tasks."""
    return _summed([pa.table([pc.list_flatten(table[c]) for c in _WINDOW.names], _WINDOW.names)])


def window_counts(closed: DataFrame, ranges: int) -> DataFrame:
    """One row ``lang, w1 to w5, n`` for each distinct window in ``closed`` (lang, batch, words, closed, times)."""
    # Batches of one language lie together, so that a task sums the same phrases.
    lists = ", ".join(f"{c} array<string>" for c in ["lang", *_COLUMNS])
    return (closed.repartitionByRange("lang", "batch").mapInArrow(_windows(ranges), f"range int, {lists}, n array<long>")
            .groupBy("range").applyInArrow(_window_sums, _WINDOW_SQL))


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """Counts of all phrases of 1 to 5 words that occur ``min_count`` times in their language.

    Returns ``lang, words, n``; a row without words has the language's number of words."""
    ensure_importable(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    batches = staged(rows.mapInArrow(_encoded, "batch long, lang string, n long, words array<string>, codes array<int>"), "word-codes", rows_per_file=1)
    totals = batches.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.array().cast("array<string>").alias("words"), "n")
    ranges = max(16, -(-(batches.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS))

    closed = None
    for size in range(2, MAX_WORDS + 2):
        if size <= MAX_WORDS:
            asked = batches.select("batch", "lang", "words", "codes").mapInArrow(
                _asked(size, ranges, min_count), "range int, batch long, keys array<long>, times array<int>")
            told = (asked.groupBy("range").applyInArrow(_frequent(min_count), "batch long, keys array<long>")
                    .groupBy("batch").agg(F.flatten(F.collect_list("keys")).alias("keys")))
            batches = staged(batches.select("batch", "lang", "words", "codes").join(told, "batch", "left").mapInArrow(_narrowed(size), _OPEN_SQL),
                             "open-windows", rows_per_file=1)
        else:
            batches = batches.mapInArrow(_longest, _OPEN_SQL)
        more = batches.select("batch", "lang", "words", "closed", "times")
        closed = more if closed is None else closed.unionByName(more)
    counted = window_counts(closed, ranges).rollup("lang", *_COLUMNS).agg(F.sum("n").alias("n"))
    words = F.filter(F.array(*_COLUMNS), lambda w: w.isNotNull())
    return (counted.select("lang", words.alias("words"), "n")
            .where((F.size("words") > 0) & ~F.array_contains("words", "") & (F.col("n") >= min_count)).unionByName(totals))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words in each language by how much more often than by chance they occur.

    Words are runs of characters other than spaces and tabs, with A-Z lowered, in pieces that
    end at line ends and ``. , ; : ! ?``.  A phrase is cut in two where that explains it best:
    ``score`` is 1000 times its count over the count expected from both parts, rounded down.
    Phrases inside a longer one that occurs as often are left out.  Returns ``lang, rank,
    phrase, a`` (its count), ``l, r`` (those of its parts), ``n`` (all words) and ``score``.  A
    NULL language counts as ``und``, a NULL text as empty.  Repeated rows count each time; other
    columns are ignored; an empty table gives an empty result."""
    counts = staged(phrase_counts(docs, text_col, lang_col, min_count), "phrases")
    parts = counts.where(F.size("words").between(1, MAX_WORDS - 1))
    candidates = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")

    shorter = F.size("words") - 1
    longer = (candidates.where(F.size("words") > 2)
              .select("lang", F.explode(F.array(F.slice("words", 1, shorter), F.slice("words", 2, shorter))).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = candidates.join(longer, ["lang", "words"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")

    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), shorter)))
            .withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words"))))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = salted_join(cuts, parts.select("lang", F.col("words").alias(part), F.col("n").alias(count)), ["lang", part], F.col("words"))
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (salted_join(cuts, totals, ["lang"], F.col("words"))
              .withColumn("x", exact("a") * exact("n") * F.lit(1000)).withColumn("y", exact("l") * exact("r")).withColumn("score", F.expr("x div y"))
              .groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
