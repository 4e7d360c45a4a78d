"""Near-duplicate groups by b-bit MinHash.

Every document's set of word shingles gives 128 minima.  Runs of five minima are band
keys: documents that share one are candidates.  Of each minimum only the two lowest
bits are kept, packed into four longs, so the similarity of a candidate pair is
estimated from counted equal bits, less those equal by chance.  Pairs that may reach
the threshold are confirmed on their full sets.

Groups can be large, so pairs are never listed in full.  Documents with equal sets are
one from the start.  Each bucket of candidates is compared with one leader, the member
that shares most of its keys with others, which is the least edited copy.  All buckets
with one leader are a family.  Where a family falls apart into several groups, those
outside the largest are compared with all others, in blocks of documents of which every
task gets two.  Similarity distance is a metric, which tells who cannot be similar to
whom given their distances to the leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexforge.llm.staging import salted_join, staged
from lexforge.llm.word_hashes import Words, mixed, text_slices, word_hashes
from lexforge.session import ensure_importable

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MINIMA, BAND_MINIMA, BANDS = 128, 5, 25
SLACK = 0.2  # five standard deviations of an estimate near the threshold
OUTSIDERS, MEMBERS = 128, 512  # documents of two blocks that are compared

_rng = np.random.default_rng(20)
_XOR = _rng.integers(0, 1 << 32, MINIMA, np.uint32)
_FACTOR = _rng.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = _rng.integers(0, 1 << 63, BAND_MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each document's distinct shingles, sorted; fewer words than one shingle are one."""
    windows, sets = words.windows(size), []
    for start, end in zip(words.bounds, words.bounds[1:]):
        if end - start >= size:
            sets.append(np.unique(windows[start:end - size + 1]))
        elif end > start:
            sets.append(Words(words.hashes[start:end], np.array([0, end - start])).windows(int(end - start)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least of each of 128 hash functions over a set."""
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(low, ((values[start:start + 256, None] ^ _XOR) * _FACTOR).min(axis=0), out=low)
    return low


def _signed(values: np.ndarray) -> list[int]:
    return np.ascontiguousarray(values).view(np.int64).tolist()


_SKETCH = ("doc_id long, n_shingles long, set_key struct<a: long, b: long>, bits array<long>, bands array<long>")


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            sets = shingle_sets(word_hashes(part.column(1), lower=True), size)
            keys, bits, bands = [], [], []
            for s in sets:
                low = minima(s)
                two = np.concatenate([low & 1, (low >> 1) & 1]).astype(np.uint8)
                keys.append(dict(zip("ab", _signed(np.array([s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)])))))
                bits.append(_signed(np.packbits(two)))
                runs = mixed(low[:BANDS * BAND_MINIMA].astype(np.uint64)).reshape(BANDS, BAND_MINIMA)
                bands.append(_signed(mixed((runs * _BAND).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))))
            yield pa.record_batch([
                part.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array(keys, pa.struct([("a", pa.int64()), ("b", pa.int64())])),
                pa.array(bits, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bits", "bands"])
    return run


def estimated(a: str, b: str) -> Column:
    """Similarity of two packed signatures, corrected for the quarter equal by chance."""
    x, y = F.col(a), F.col(b)
    differ = sum((F.bit_count(x[i].bitwiseXOR(y[i]).bitwiseOR(x[i + 2].bitwiseXOR(y[i + 2]))) for i in (0, 1)), F.lit(0))
    return ((1 - differ / MINIMA) - 0.25) / 0.75


def linked(common: np.ndarray, union: np.ndarray, threshold: float) -> np.ndarray:
    return 10_000 * common >= round(threshold * 10_000) * union


def _compared(size: int, threshold: float):
    """Exact similarity of pairs (leader, rep, leader_text, text), on their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2, 4 << 20):
            sets = [shingle_sets(word_hashes(part.column(i), lower=True), size) for i in (2, 3)]
            total = np.array([len(a) + len(b) for a, b in zip(*sets)])
            common = total - np.array([len(np.union1d(a, b)) for a, b in zip(*sets)])
            yield pa.record_batch([*part.columns[:2], pa.array(common / (total - common)),
                                   pa.array(linked(common, total - common, threshold))], names=["leader", "rep", "similarity", "linked"])
    return run


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    out = np.zeros((len(left), len(right)), np.int64)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(shared), 4096):
        some = shared[start:start + 4096]
        sides = []
        for sets in (left, right):
            has = np.zeros((len(sets), len(some)), np.float32)
            for row, values in zip(has, sets):
                near = values[np.searchsorted(values, some[0]):np.searchsorted(values, some[-1], "right")]
                at = np.searchsorted(some, near)
                row[at[some[at] == near]] = 1
            sides.append(has)
        out += (sides[0] @ sides[1].T).astype(np.int64)  # at most 4096 each, exact in 32-bit floats
    return out


def _blocks_compared(size: int, threshold: float):
    """Links between outsiders and members of other groups in two blocks of one family."""
    def run(table: pa.Table) -> pa.Table:
        outside = table["outside"].to_numpy()
        sets = np.empty(len(outside), object)
        sets[:] = shingle_sets(word_hashes(table["text"].combine_chunks(), lower=True), size)
        rep, root = table["rep"].to_numpy(), table["root"].to_numpy()
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        common = common_shingles(list(sets[left]), list(sets[right]))
        sizes = np.array(list(map(len, sets)))
        a, b = np.nonzero(linked(common, sizes[left][:, None] + sizes[right] - common, threshold) & (root[left][:, None] != root[right]))
        # One link between two groups is enough.
        pairs = np.unique(np.column_stack([root[left][a], root[right][b]]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def connected(edges: DataFrame) -> DataFrame:
    """Components of undirected ``edges`` (a, b): each node but the smallest with the smallest.

    Alternately links larger neighbours, then all, to each node's smallest neighbour until
    nothing changes; the tables stay on the executors."""
    low = F.least("a", "b")
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), low.alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("m").alias("b")).where("a <> b").distinct())
        edges = staged(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Group documents linked by shingle sets of at least ``threshold`` Jaccard similarity.

    Words are runs of characters other than ASCII white space, with A-Z lowered.  Returns
    one row per input row: ``doc_id, n_shingles, component_id, kept``.  ``component_id``
    is the smallest id that links lead to; ``kept`` marks that document.  A text with fewer
    words than one shingle is one shingle; without words (or NULL) it is linked with
    nothing.  A NULL id is never kept unless it stands alone; rows repeated with their id
    are in one group, and all are marked alike.  Other columns are ignored; an empty table
    gives an empty result."""
    ensure_importable(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = staged(rows.mapInArrow(_sketches(shingle_words), _SKETCH), "sketches")
    # One representative of all documents with the same set.
    sets = staged(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
                  .agg(F.min("doc_id").alias("rep"), F.first("bits").alias("bits"), F.first("bands").alias("bands")), "sets")
    bits = sets.select("rep", "bits")

    entries = sets.select("rep", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(entries.join(shared, "bucket"), "candidates")
    rank = F.struct(F.col("fame"), -F.col("rep"), "rep")
    leaders = (members.join(members.groupBy("rep").agg(F.sum("n").alias("fame")), "rep")
               .groupBy("bucket").agg(F.max(rank)["rep"].alias("leader")))
    families = members.join(leaders, "bucket").select("leader", "rep").distinct()
    met = staged(families.join(bits, "rep").join(bits.select(F.col("rep").alias("leader"), F.col("bits").alias("leader_bits")), "leader")
                 .select("leader", "rep", estimated("bits", "leader_bits").alias("estimate")), "families")

    # Ids are written first: their size is known then, and while it is small no text is shuffled.
    candidates = staged(members.select(F.col("rep").alias("doc_id")).distinct(), "candidate-ids")
    texts = staged(rows.join(candidates, "doc_id", "left_semi"), "candidate-texts")

    def with_text(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.join(texts.select(F.col("doc_id").alias(column), F.col("text").alias(name)), column)

    likely = met.where((F.col("estimate") >= threshold - SLACK) & (F.col("rep") != F.col("leader"))).select("leader", "rep")
    exact = staged(with_text(with_text(likely, "rep", "text"), "leader", "leader_text").select("leader", "rep", "leader_text", "text")
                   .mapInArrow(_compared(shingle_words, threshold), "leader long, rep long, similarity double, linked boolean"), "compared")
    links = exact.where("linked").select(F.col("leader").alias("a"), F.col("rep").alias("b"))
    roots = connected(links)

    open_members = staged(_open_members(_with_root(met.join(exact.select("leader", "rep", "similarity"), ["leader", "rep"], "left"), "rep", roots), threshold), "open")
    sides = (open_members.withColumn("outside", F.explode(F.when(F.col("outsider"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
             .withColumn("own", F.pmod(F.xxhash64("rep"), F.when(F.col("outside"), F.col("outside_blocks")).otherwise(F.col("member_blocks"))))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("outside"), F.col("member_blocks")).otherwise(F.col("outside_blocks")) - 1)))
             .withColumn("x", F.when(F.col("outside"), F.col("own")).otherwise(F.col("other")))
             .withColumn("y", F.when(F.col("outside"), F.col("other")).otherwise(F.col("own"))))
    more = staged(with_text(sides, "rep", "text").select("leader", "x", "y", "rep", F.col("rep_root").alias("root"), "outside", "text")
                  .groupBy("leader", "x", "y").applyInArrow(_blocks_compared(shingle_words, threshold), "a long, b long"), "links")
    roots = connected(links.unionByName(more))

    groups = _with_root(sets.select("set_key", "rep"), "rep", roots).select("set_key", F.col("rep_root").alias("component"))
    return (sketches.join(groups.withColumn("some", F.lit(True)), "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def _with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Add the group that ``column`` belongs to so far, itself if none."""
    found = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return df.join(found, column, "left").withColumn(f"{column}_root", F.coalesce("_root", column)).drop("_root")


def _open_members(met: DataFrame, threshold: float) -> DataFrame:
    """Members of families with several groups that may still be similar to another group's.

    Outsiders are those outside a family's largest group.  Of that group, let x be closer to
    the leader than every outsider by more than the distance that links: then x and no
    outsider can be linked."""
    near = F.when(F.col("rep") == F.col("leader"), 1.0).otherwise(F.col("similarity"))
    members = met.select("leader", "rep", "rep_root", F.coalesce(near, F.col("estimate") - SLACK).alias("least"),
                         F.coalesce(near, F.col("estimate") + SLACK).alias("most"))
    largest = (members.groupBy("leader", "rep_root").agg(F.count("*").alias("n"), F.max("most").alias("most"))
               .groupBy("leader").agg(F.max(F.struct("n", "rep_root", "most")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"))
               .where("groups > 1").select("leader", F.col("main.rep_root").alias("main"), "n", (F.col("n") - F.col("main.n")).alias("outsiders")))
    marked = salted_join(members, largest, ["leader"], F.col("rep")).withColumn("outsider", F.col("rep_root") != F.col("main"))
    reach = marked.where("outsider").groupBy("leader").agg(F.max("most").alias("reach"))
    blocks = lambda n, size: F.ceil(F.col(n) / size).cast("long")
    return (salted_join(marked, reach, ["leader"], F.col("rep")).where(F.col("outsider") | (F.col("least") - F.col("reach") <= 1 - threshold))
            .select("leader", "rep", "rep_root", "outsider", blocks("outsiders", OUTSIDERS).alias("outside_blocks"), blocks("n", MEMBERS).alias("member_blocks")))
