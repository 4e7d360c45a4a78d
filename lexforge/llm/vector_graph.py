"""Nearest vectors by inner product with a small-world graph for each shard.

Vectors are dealt by hash into shards of bounded size.  A shard's graph has layers:
the lowest holds all its vectors, each higher one a random sixteenth of the layer
below.  Neighbours are flat arrays of fixed width.  A search starts at the top, walks to
the closest vectors of each layer and enters the next one there; many queries walk at
once.  Every shard is searched and the results are merged.

Largest inner product becomes least distance by one more coordinate that brings all
vectors of a shard to the same length.  Equal vectors are one node with their smallest
ids, as many as a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexforge.llm.staging import staged
from lexforge.session import ensure_importable

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
LINKS = 24  # chosen by each node; as many again can come back
LAYER_RATIO = 16
CANDIDATES = 64
BREADTH = 128


def neighbours(vectors: np.ndarray) -> np.ndarray:
    """Neighbour array of one layer: each row's links, -1 where there are fewer.

    A node links to close nodes that are not closer to one already linked, so links lead
    in all directions, then to the closest others.  Links are made mutual while there is
    room."""
    n = len(vectors)
    out = np.full((n, 2 * LINKS), -1, np.int32)
    if n < 2:
        return out
    wide = min(CANDIDATES, n - 1)
    for start in range(0, n, 256):
        rows = np.arange(start, min(n, start + 256))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        close = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-close, axis=1, kind="stable")
        found, close = np.take_along_axis(found, order, axis=1), np.take_along_axis(close, order, axis=1)
        own = vectors[found]
        between = own @ own.transpose(0, 2, 1)
        linked = np.zeros(found.shape, bool)
        for j in range(wide):
            hidden = (linked[:, :j] & (between[:, j, :j] > close[:, j, None])).any(axis=1)
            linked[:, j] = ~hidden & (linked.sum(axis=1) < LINKS)
        linked |= np.cumsum(~linked, axis=1) <= LINKS - linked.sum(axis=1, keepdims=True)  # the closest fill what is left
        place = np.cumsum(linked, axis=1) - 1
        i, j = np.nonzero(linked)
        out[rows[i], place[i, j]] = found[i, j]
    used = (out >= 0).sum(axis=1)
    source, slot = np.nonzero(out >= 0)
    target = out[source, slot]
    mutual = (out[target] == source[:, None]).any(axis=1)
    source, target = source[~mutual], target[~mutual]
    order = np.lexsort((-(vectors[source] * vectors[target]).sum(axis=1), target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    room = used[target] + rank < 2 * LINKS
    out[target[room], (used[target] + rank)[room]] = source[room]
    return out


def build(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, list[np.ndarray]]:
    """Node order and the neighbour arrays of all layers, lowest first.

    In that order each layer is the beginning of the one below."""
    order = np.random.default_rng(seed).permutation(len(vectors))
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    level = np.column_stack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))])[order].astype(np.float32)
    sizes = [len(vectors)]
    while sizes[-1] > LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    return order, [neighbours(level[:n]) for n in sizes]


def walk(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, breadth: int) -> np.ndarray:
    """The ``breadth`` closest nodes that each query finds in a layer, closest first; -1 if fewer."""
    rows, n = np.arange(len(queries))[:, None], len(layer)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    seen[rows, entry] = True
    near = np.einsum("qd,qed->qe", queries, vectors[entry])
    near[entry < 0] = -np.inf
    pad = max(0, breadth - entry.shape[1])
    pool = np.pad(entry, ((0, 0), (0, pad)), constant_values=-1)
    near = np.pad(near, ((0, 0), (0, pad)), constant_values=-np.inf)
    done = pool < 0
    while True:
        open_near = np.where(done, -np.inf, near)
        best = np.argsort(-open_near, axis=1)[:, :2]
        going = np.take_along_axis(~done, best, axis=1)
        if not going.any():
            break
        np.put_along_axis(done, best, True, axis=1)
        at = np.where(going, np.take_along_axis(pool, best, axis=1), 0)
        found = np.where(going[:, :, None], layer[at], -1).reshape(len(queries), -1)
        found = np.where(seen[rows, found], -1, found)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[rows, found] = True
        score = np.einsum("qd,qed->qe", queries, vectors[found])
        score[found < 0] = -np.inf
        pool, near, done = (np.concatenate(x, axis=1) for x in ((pool, found), (near, score), (done, found < 0)))
        order = np.argsort(-near, axis=1, kind="stable")[:, :max(breadth, entry.shape[1])]
        pool, near, done = (np.take_along_axis(x, order, axis=1) for x in (pool, near, done))
    return pool[:, :breadth]


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """Closest nodes to each query; ``vectors`` are in node order."""
    top = len(layers[-1])
    entry = np.repeat(np.arange(top)[None, :], len(queries), axis=0)
    for i, layer in reversed(list(enumerate(layers))):
        entry = walk(vectors, layer, queries, entry, breadth if i == 0 else min(16, breadth))
        entry = entry[:, : max(1, int((entry >= 0).sum(axis=1).max(initial=1)))]
    return entry


_NODE = "dim int, shard int, block int, ids binary, vectors binary, bounds binary, sizes array<int>, links binary"


def _graph(frame: pd.DataFrame) -> pd.DataFrame:
    """One shard's rows (vector, ids) as one row of flat arrays."""
    frame = frame.sort_values("first")
    vectors = np.stack(frame.embedding.to_numpy()).astype(np.float32)
    order, layers = build(vectors)
    ids = [frame.ids.iloc[i] for i in order]
    return pd.DataFrame({
        "dim": [frame.dim.iloc[0]], "shard": [frame.shard.iloc[0]], "block": [-1],
        "ids": [np.concatenate(ids).astype(np.int64).tobytes()], "vectors": [vectors[order].tobytes()],
        "bounds": [np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int64).tobytes()],
        "sizes": [[len(x) for x in layers]], "links": [np.concatenate(layers).tobytes()]})


def _queries(frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "dim": [frame.dim.iloc[0]], "block": [frame.block.iloc[0]], "ids": [frame.vec_id.to_numpy(np.int64).tobytes()],
        "vectors": [np.stack(frame.embedding.to_numpy()).astype(np.float32).tobytes()]})


def _answers(k: int):
    """Search each shard's graph, which comes first, with the blocks of queries that follow."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                vectors = np.frombuffer(row.vectors, np.float32).reshape(-1, row.dim)
                ids = np.frombuffer(row.ids, np.int64)
                if row.block < 0:
                    nodes, node_ids, bounds = vectors, ids, np.frombuffer(row.bounds, np.int64)
                    layers = np.split(np.frombuffer(row.links, np.int32).reshape(-1, 2 * LINKS), np.cumsum(row.sizes)[:-1])
                    continue
                found = search(nodes, layers, vectors, max(BREADTH, k + 1))
                exact = np.einsum("qd,qed->qe", vectors.astype(np.float64), nodes[found].astype(np.float64))
                out = []
                for query, at, scores in zip(ids, found, exact):
                    at, scores = at[at >= 0], scores[at >= 0]
                    sizes = bounds[at + 1] - bounds[at]
                    first = np.repeat(bounds[at] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
                    own, score = node_ids[first + np.arange(sizes.sum())], np.repeat(scores, sizes)
                    own, score = own[own != query], score[own != query]
                    best = np.lexsort((own, -score))[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": own[best], "score": score[best]}))
                yield pd.concat(out)
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``queries`` has the same columns as ``vectors``; a query's own id is no answer.  Returns
    ``query_id, rank`` (from 1), ``vec_id, score``, by score, ties by smaller id.  Vectors that
    are NULL, all zero, or hold NULL or non-finite components take no part, nor do rows
    without id; vectors of another length are never compared.  Repeated rows count once.
    Other columns are ignored; without vectors or queries the result is empty."""
    ensure_importable(vectors.sparkSession)
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
                .withColumn("dim", F.size("embedding")))

    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = staged(usable(vectors).withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("dim", "embedding")
                   .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // shard_vectors))
    dealt = nodes.withColumn("first", F.col("ids")[0]).withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int"))
    graphs = staged(dealt.groupBy("dim", "shard").applyInPandas(_graph, _NODE), "vector-graphs")

    asked = staged(usable(queries), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .groupBy("dim", "block").applyInPandas(_queries, "dim int, block int, ids binary, vectors binary"))
    # Each shard's task reads its graph once, then all blocks of queries.
    sent = packed.join(graphs.select("dim", "shard"), "dim")
    both = graphs.unionByName(sent, allowMissingColumns=True)
    answers = both.repartition("dim", "shard").sortWithinPartitions("dim", "shard", "block").mapInPandas(
        _answers(k), "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
