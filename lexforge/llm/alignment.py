"""Align the tokens of two tokenizers on the bytes of their texts.

Both tokenizers start a new token where a space follows a word, so texts are cut there
and equal pieces of a batch are encoded and aligned once.  Alignment is done on Arrow
columns: token lists are flattened, token ends are sums of byte lengths within each piece,
and the ends of both tokenizers are hash-joined.  Every end, of either tokenizer, closes
one link between the two tokens that lie before it; an end of both closes a group.

How often two ids are linked is counted for each batch and summed by Spark.  The sums go
back to the batches, not to every document: a batch knows each of its id pairs once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexforge.llm.bpe import read_ranks
from lexforge.llm.staging import staged
from lexforge.llm.token_ids import encoder, token_ids
from lexforge.llm.word_hashes import text_slices
from lexforge.session import ensure_importable

BATCH_BYTES = 8 << 20
B_IDS = 1 << 31  # a pair of ids is one number: a * B_IDS + b
_MARK = "▁"  # how pieces write a space

_DOC = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
        ("groups_sha256", pa.string())]
# A row is a document with its pairs (places in the batch's list, how often), or a batch with that list.
_ROW = pa.schema([("batch", pa.int64()), *_DOC, ("codes", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
                  ("pairs", pa.list_(pa.int64())), ("pair_times", pa.list_(pa.int64()))])
_ROW_SQL = ("batch long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "codes array<int>, times array<int>, pairs array<long>, pair_times array<long>")


class Tokens:
    """A tokenizer's ids with what each stands for."""

    def __init__(self, entries: list[bytes], encode):
        self.encode = encode
        self.bytes = pa.array(entries, pa.large_binary())
        self.sizes = pa.array(list(map(len, entries)), pa.int64())
        self.names = pa.array([str(i) for i in range(len(entries))], pa.large_string())


@lru_cache(maxsize=1)
def byte_pair_tokens(ranks_file: bytes) -> Tokens:
    """Tokens of a rank file, on texts that bring their leading space."""
    ranks = read_ranks(ranks_file)
    entries = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        entries[rank] = token
    encoding = encoder(ranks_file)
    return Tokens(entries, lambda texts: [token_ids(encoding, text) for text in texts])


@lru_cache(maxsize=1)
def piece_tokens(model: bytes) -> tuple[Tokens, bool]:
    """Tokens of a SentencePiece model, which puts a space first by itself, and whether none spans the start of a space."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    entries = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(_MARK, " ").encode() for i, p in enumerate(pieces)]
    apart = not any(re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces)
    return Tokens(entries, lambda texts: processor.encode([text[1:] for text in texts], num_threads=1)), apart


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes where a space follows something other than white space; never a text's last byte.

    White space beyond ASCII is told by its first bytes, which it shares with a few other characters."""
    before = np.concatenate([np.zeros(3, np.uint8), data])
    one, two, three = before[2:-1], before[1:-2], before[:-3]
    wide = (three >= 0xE1) & (three <= 0xE3) & np.isin(two, (0x80, 0x81, 0x9A)) | (two == 0xC2) & np.isin(one, (0x85, 0xA0))
    starts = (data == 0x20) & (one > 0x20) & ~wide
    starts[ends[ends > 0] - 1] = False
    return np.flatnonzero(starts)


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _joined(values: pa.Array, offsets: np.ndarray, by: str) -> pa.Array:
    return pc.binary_join(_lists(offsets, values), pa.scalar(by.encode(), values.type))


def _ends(tokens: pa.Array, sizes: pa.Array, name: str) -> pa.Table:
    """Each token's piece and end in one key, and its place among all tokens."""
    piece = pc.list_parent_indices(tokens).cast(pa.int64())
    total = pc.cumulative_sum(pc.take(sizes, pc.list_flatten(tokens)))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), tokens.offsets[:-1])
    end = pc.subtract(total, pc.take(before, piece))
    return pa.table({"key": pc.add(pc.shift_left(piece, 32), end), name: pa.array(np.arange(len(piece)))})


def align(texts: pa.Array, a: Tokens, b: Tokens) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Align each of ``texts``, all with a leading space.

    Returns a table ``valid, n_a, n_b, n_groups, groups``, and all links as id pairs with
    the number of links before each text.  A text is valid when the tokens of both sides
    stand for exactly its bytes; others have no tokens."""
    strings = texts.cast(pa.large_string()).to_pylist()
    sides, valid = [], pa.array(np.ones(len(texts), bool))
    for tokens in (a, b):
        ids = pa.array(tokens.encode(strings), pa.list_(pa.int32()))
        same = pc.equal(_joined(pc.take(tokens.bytes, pc.list_flatten(ids)), ids.offsets.to_numpy(), ""), texts)
        valid = pc.and_(valid, same)
        sides.append(ids)
    sizes = [np.where(valid.to_numpy(zero_copy_only=False), pc.list_value_length(ids).to_numpy(), 0) for ids in sides]
    sides = [_lists(np.append(0, np.cumsum(size)), pc.filter(pc.list_flatten(ids), pc.take(valid, pc.list_parent_indices(ids))))
             for ids, size in zip(sides, sizes)]
    ends = (_ends(sides[0], a.sizes, "a").join(_ends(sides[1], b.sizes, "b"), "key", join_type="full outer", use_threads=False)
            .sort_by("key").combine_chunks())
    shared = ends.filter(pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"])))
    groups = []
    for side, tokens, name in ((sides[0], a, "a"), (sides[1], b, "b")):
        groups.append(_joined(pc.take(tokens.names, side.values), np.append(0, shared[name].to_numpy() + 1), ","))
    before = np.searchsorted(shared["key"].to_numpy(), np.arange(len(texts) + 1) << 32)
    linked = [pc.take(side.values, pc.fill_null_backward(ends[name]).combine_chunks()).to_numpy().astype(np.int64)
              for side, name in zip(sides, "ab")]
    return (pa.table({"valid": valid, "n_a": sizes[0], "n_b": sizes[1], "n_groups": np.diff(before),
                      "groups": _joined(pc.binary_join_element_wise(*groups, pa.scalar("|", pa.large_string())), before, ";")}),
            linked[0] * B_IDS + linked[1], np.searchsorted(ends["key"].to_numpy(), np.arange(len(texts) + 1) << 32))


def _per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def _documents(part: pa.RecordBatch, number: int, a: Tokens, b: Tokens, apart: bool) -> Iterator[pa.RecordBatch]:
    """Rows of one batch (doc_id, text)."""
    text = part.column(1).cast(pa.large_string()).fill_null("")
    spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(pa.scalar(" ", text.type), text, pa.scalar("", text.type)))
    offsets = np.append(0, np.cumsum(pc.binary_length(spaced).to_numpy()))
    data = np.frombuffer(b"".join(x.as_buffer() for x in spaced), np.uint8)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], word_starts(data, offsets[1:]) if apart else []).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    known = pieces.dictionary_encode()
    piece, bounds = known.indices.to_numpy(), np.searchsorted(starts, offsets)
    aligned, links, link_bounds = align(known.dictionary, a, b)

    valid = _per_document(~aligned["valid"].to_numpy()[piece], bounds) == 0
    counts = {c: _per_document(aligned[c].to_numpy()[piece], bounds) * valid for c in ("n_a", "n_b", "n_groups")}
    groups = _joined(pc.take(aligned["groups"].combine_chunks(), known.indices), bounds, ";")
    digests = [hashlib.sha256(x.as_buffer()).hexdigest() if n else "" for x, n in zip(groups, counts["n_a"])]

    # Each document's pairs, as places in the batch's list of pairs.
    pairs = pa.array(links).dictionary_encode()
    held = _lists(link_bounds, pairs.indices)
    document = np.repeat(np.arange(len(part)), np.diff(bounds))
    of_valid = valid[document]
    taken = held.take(pa.array(piece[of_valid]))
    found = (pa.table({"doc": pc.take(pa.array(document[of_valid]), pc.list_parent_indices(taken)), "code": pc.list_flatten(taken)})
             .group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")]).sort_by([("doc", "ascending"), ("code", "ascending")]).combine_chunks())
    at = np.searchsorted(found["doc"].to_numpy(), np.arange(len(part) + 1))
    times = found["count_all"].combine_chunks()
    columns = {"batch": np.full(len(part), number), "doc_id": part.column(0), **counts,
               "n_links": _per_document(times.to_numpy(), at), "groups_sha256": digests,
               "codes": _lists(at, found["code"].combine_chunks()), "times": _lists(at, times.cast(pa.int32()))}
    yield _rows(columns, len(part))
    total = found.group_by("code", use_threads=False).aggregate([("count_all", "sum")]).sort_by("code").combine_chunks()
    whole = np.zeros(len(pairs.dictionary), np.int64)
    whole[total["code"].to_numpy()] = total["count_all_sum"].to_numpy()
    yield _rows({"batch": [number], "pairs": _lists([0, len(whole)], pairs.dictionary), "pair_times": _lists([0, len(whole)], pa.array(whole))}, 1)


def _rows(columns: dict, n: int) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _ROW], schema=_ROW)


def _aligned(ranks_file, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, (b, apart) = byte_pair_tokens(ranks_file.value), piece_tokens(model.value)
        for i, part in enumerate(text_slices(batches, 1, BATCH_BYTES)):
            yield from _documents(part, (TaskContext.get().partitionId() << 32) + i, a, b, apart)
    return run


def _counted(docs: pa.Table, told: pa.Table) -> pa.Table:
    """Add to the documents of one batch what the corpus says about their pairs."""
    count, best = (np.zeros(len(told), np.int64) for _ in range(2))
    count[told["code"].to_numpy()], best[told["code"].to_numpy()] = told["count"].to_numpy(), told["best"].to_numpy()
    codes, times = docs["codes"].combine_chunks(), docs["times"].combine_chunks()
    code, n = codes.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    at = np.append(0, np.cumsum(pc.list_value_length(codes).to_numpy()))
    return (docs.select([name for name, _ in _DOC]).append_column("n_best", pa.array(_per_document(n * best[code], at)))
            .append_column("count_sum", pa.array(_per_document(n * count[code], at))))


def align_documents(docs: DataFrame, ranks_file: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align byte-pair tokens (A) with SentencePiece tokens (B) on every whole text.

    Returns one row per input row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    of groups and of links, ``groups_sha256`` (of the ids in each group), ``n_best`` (links
    of a B id with the A id, or one of those, that it meets most often in the corpus) and
    ``count_sum`` (over its links, how often the corpus links the same ids).  A NULL or
    empty text has no tokens, nor has one that either tokenizer changes: zeros and ''.
    Ids may be NULL or repeated; other columns are ignored; an empty table gives an empty
    result."""
    ensure_importable(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = staged(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                  .mapInArrow(_aligned(context.broadcast(ranks_file), context.broadcast(model)), _ROW_SQL), "aligned")
    pairs = (rows.where("pairs IS NOT NULL").select("batch", F.posexplode(F.arrays_zip("pairs", "pair_times")).alias("code", "x"))
             .select("batch", "code", F.col("x.pairs").alias("pair"), F.col("x.pair_times").alias("n")))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair") % B_IDS))
    told = pairs.join(counts.withColumn("best", (F.col("count") == most).cast("long")), "pair").select(F.col("batch").alias("of_batch"), "code", "count", "best")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return (rows.where("pairs IS NULL").drop("pairs", "pair_times").groupBy("batch").cogroup(told.groupBy("of_batch"))
            .applyInArrow(_counted, schema))
