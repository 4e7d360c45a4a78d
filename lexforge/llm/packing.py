"""Pack documents into fixed-length training sequences with a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence.  Full pieces are sequences of
their own; the others are dealt by hash into blocks of bounded size, each packed on
its own.  A block starts from best fit in descending order and is done when it meets
a proven lower bound.  The rest evolve on several islands: a child takes whole
well-filled bins from one parent, drops the other parent's bins that share a document
with them, and places the displaced documents by best fit.  After each epoch every
island sends its best packing to the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexforge.llm.staging import staged
from lexforge.llm.token_ids import encoder, id_array, token_ids
from lexforge.session import ensure_importable

SEQUENCE_TOKENS = 1024
END_ID = 2
BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
POPULATION = 6
CHILDREN = 30

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

Bins = list[list[int]]


def document_pieces(docs: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Token ids of whole texts, each followed by ``end_id``, cut into pieces.

    All pieces but a document's first are full."""
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = id_array(token_ids(encoding, text.as_py()), end_id)
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    data = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data)) + (data,) * keep_ids)
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], schema=pa.schema(fields))

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(cut, _PIECES + ", ids binary" * keep_ids))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on bins: what lies over half a bin cannot share one with its like."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half, best = capacity // 2, -(-int(total[-1]) // capacity)
    for small in range(half + 1):
        alone = number[-1] - number[capacity - small]
        large = number[capacity - small] - number[half]
        room = large * capacity - (total[capacity - small] - total[half])
        rest = total[half] - (total[small - 1] if small else 0)
        best = max(best, int(alone + large + max(0, -(-int(rest - room) // capacity))))
    return best


def best_fit(lengths: list[int], order: list[int], capacity: int, bins: Bins) -> Bins:
    """Put each item of ``order`` where it leaves the least room; opens bins as needed."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room r
    for i, items in enumerate(bins):
        room = capacity - sum(lengths[x] for x in items)
        by_room[room].append(i)
        rooms |= 1 << room
    for item in order:
        fitting = rooms >> lengths[item]
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + lengths[item]
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        room -= lengths[item]
        by_room[room].append(at)
        rooms |= 1 << room
    return bins


def _fitness(lengths: list[int], capacity: int, bins: Bins) -> tuple[int, float]:
    return -len(bins), sum((sum(lengths[x] for x in b) / capacity) ** 2 for b in bins)


def crossed(lengths: list[int], capacity: int, into: Bins, donor: Bins, rng: np.random.Generator) -> Bins:
    """A child of two packings."""
    fullest = sorted(donor, key=lambda b: -sum(lengths[x] for x in b))[:max(1, len(donor) // 2)]
    given = [list(b) for b in fullest if rng.random() < 0.5] or [list(fullest[0])]
    taken = {x for b in given for x in b}
    displaced = []
    for b in into:
        if taken.isdisjoint(b):
            given.append(list(b))
        else:
            displaced += [x for x in b if x not in taken]
    return best_fit(lengths, sorted(displaced, key=lambda x: -lengths[x]), capacity, given)


def evolved(lengths: list[int], capacity: int, population: list[Bins], bound: int, seed: int) -> list[Bins]:
    """One epoch of one island; the best packing comes first."""
    rng = np.random.default_rng(seed)
    while len(population) < POPULATION:
        noise = rng.normal(1, 0.1, len(lengths))
        population.append(best_fit(lengths, sorted(range(len(lengths)), key=lambda x: -lengths[x] * noise[x]), capacity, []))
    scored = sorted(((_fitness(lengths, capacity, p), i, p) for i, p in enumerate(population)), reverse=True)
    for child_no in range(CHILDREN):
        if -scored[0][0][0] <= bound:
            break
        a, b = rng.choice(len(scored), 2, replace=False)
        child = crossed(lengths, capacity, scored[min(a, b)][2], scored[max(a, b)][2], rng)
        scored = sorted([*scored, (_fitness(lengths, capacity, child), len(population) + child_no, child)], reverse=True)[:POPULATION]
    return [p for _, _, p in scored]


def _numbered(bins: Bins, n: int) -> list[int]:
    """Each item's bin."""
    out = [0] * n
    for i, items in enumerate(bins):
        for x in items:
            out[x] = i
    return out


def _grouped(numbers: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(numbers, default=-1) + 1)]
    for x, i in enumerate(numbers):
        bins[i].append(x)
    return bins


def _islands(capacity: int, epoch: int):
    """An epoch for each row (block, island, lengths, population)."""
    def run(frames):
        for frame in frames:
            out = []
            for row in frame.itertuples():
                lengths = [int(x) for x in row.lengths]
                bound = fewest_bins(np.array(lengths), capacity)
                population = [_grouped([int(x) for x in p]) for p in row.population]
                if epoch:
                    population = evolved(lengths, capacity, population, bound, hash((row.block, row.island, epoch)) & 0x7FFFFFFF)
                else:
                    population = [best_fit(lengths, sorted(range(len(lengths)), key=lambda x: -lengths[x]), capacity, [])]
                out.append((row.block, row.island, row.lengths, [_numbered(p, len(lengths)) for p in population],
                            len(population[0]), bound))
            yield type(frame)(out, columns=["block", "island", "lengths", "population", "bins", "bound"])
    return run


def pack_documents(docs: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Pack every whole text into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, with ``keep_ids``, ``ids`` (binary, little-endian uint32).
    ``start`` counts the document's ids before the piece, ``offset`` those before it in
    its sequence.  A NULL or empty text is the end id alone.  Repeated rows are packed
    each; other columns are ignored; an empty table gives an empty result."""
    pieces = document_pieces(docs, ranks_file, id_col, text_col, capacity, end_id, keep_ids)
    columns = [*pieces.columns, "sequence_id", "offset"]
    if keep_ids:  # Blocks hold many pieces in one row: ids stay out of them and are joined to the places by this key.
        pieces = pieces.withColumn("key", F.monotonically_increasing_id())
    pieces = staged(pieces, "pieces")
    full = (pieces.where(F.col("length") == capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    rest = pieces.where(F.col("length") < capacity)
    blocks = max(1, -(-rest.count() // BLOCK_PIECES))
    fields = [c for c in pieces.columns if c not in ("length", "ids")]
    dealt = staged(
        rest.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
        .groupBy("block").agg(F.collect_list(F.struct("length", *fields)).alias("items")), "blocks")

    schema = "block long, island int, lengths array<long>, population array<array<int>>, bins int, bound int"
    start = dealt.select("block", F.lit(0).alias("island"), F.col("items.length").alias("lengths"),
                         F.array().cast("array<array<int>>").alias("population"))
    state = staged(start.mapInPandas(_islands(capacity, 0), schema), "packed")
    done = [state]
    open_rows = state.where("bins > bound").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    for epoch in range(1, EPOCHS + 1):
        state = staged(open_rows.drop("bins", "bound").repartition("block", "island")
                       .mapInPandas(_islands(capacity, epoch), schema), "packed")
        done.append(state)
        solved = state.where("bins <= bound").select("block").distinct()
        migrants = state.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                                F.slice("population", 1, 1).alias("migrant"))
        open_rows = (state.join(solved, "block", "left_anti").join(migrants, ["block", "island"])
                     .withColumn("population", F.concat("migrant", F.slice("population", 1, POPULATION - 1))).drop("migrant"))
    union = done[0]
    for more in done[1:]:
        union = union.unionByName(more)
    best = union.groupBy("block").agg(F.min_by(F.col("population")[0], F.struct("bins", "island")).alias("bin"))
    placed = (dealt.join(best, "block")
              .select("block", F.explode(F.arrays_zip("items", "bin")).alias("x"))
              .select("block", "x.bin", "x.items.*"))
    # A sequence holds at most ``capacity`` pieces.
    before = ("SUM(length) OVER (PARTITION BY block, bin ORDER BY length DESC, doc_id, piece, start "
              "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - length")
    packed = placed.withColumn("offset", F.expr(before)).withColumn(
        "sequence_id", F.col("block") * F.lit(BLOCK_PIECES * 1024) + F.col("bin"))
    if keep_ids:
        packed = packed.join(rest.select("key", "ids"), "key")
    return full.select(columns).unionByName(packed.select(columns))
