"""Byte-level BPE encoding and decoding in linear time.

Bytes are read as Latin-1 characters, so that a character automaton can find every
vocabulary token in a piece of text in one pass.  The encoder walks from left to
right with the longest token, steps back to a shorter one where two neighbours
could not stand side by side after merging, and never visits a dead position twice.
Whether two tokens can be neighbours depends on the two alone, so it is merged out
once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexforge.session import ensure_importable

# What \s matches in the split pattern.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space followed by anything else: pieces never span the start of white space.
_CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_PIECES = regex.compile(SPLIT_PATTERN)
NO_RANK = 1 << 62
MAX_REMEMBERED = 400_000
MAX_REMEMBERED_CHARS = 64


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class _Remembered(dict):
    """Encoded chunks by text; forgets all when full, and never holds long ones."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= MAX_REMEMBERED_CHARS:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[chunk] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        if not all(chr(byte) in self.ranks for byte in range(256)):
            raise ValueError("the rank table lacks single bytes")
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, str] = {}
        self.chunks = _Remembered(self._encode_chunk)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, lowest rank first, ends with these two tokens."""
        parts = list(left + right)
        ranks = [self.ranks.get(a + b, NO_RANK) for a, b in pairwise(parts)]
        border = len(left) - 1  # the last part of ``left``
        while (rank := min(ranks, default=NO_RANK)) < NO_RANK:
            at = ranks.index(rank)
            if at == border:
                return False
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], NO_RANK)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], NO_RANK)
        return len(parts) == 2

    def _compatible(self, left: str, right: str) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= 4 * MAX_REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._stay_apart(left, right)
        return known

    def _shorter(self, token: str) -> str:
        """The next shorter token that ``token`` starts with; empty if there is none."""
        known = self.prefixes.get(token)
        if known is None:
            known = self.prefixes[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")
        return known

    def _encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as Latin-1 characters of its bytes."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        chosen: list[str] = []
        dead: set[int] = set()
        at = 0
        longest = self.automaton.iter_long(piece)
        while at < len(piece):
            last, token = next(longest)
            while True:
                while token and (at + len(token) in dead or chosen and not self._compatible(chosen[-1], token)):
                    token = self._shorter(token)
                if token:
                    break
                dead.add(at)
                token = chosen.pop()
                at -= len(token)
            chosen.append(token)
            at += len(token)
            if at != last + 1:
                longest = self.automaton.iter_long(piece, at)
        return [self.ranks[token] for token in chosen]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in _PIECES.findall(chunk):
            ids += self._encode_piece(piece.encode().decode("latin-1"))
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.chunks.__getitem__, _CHUNKS.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _loaded(ranks_file: bytes) -> ByteBpe:
    """One encoder for all tasks of a worker process, with what it remembers."""
    return ByteBpe(read_ranks(ranks_file))


def encode_documents(docs: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``ranks_file`` is the content of the rank file; it is broadcast, and its size is
    that of one vocabulary.  Returns one row per input row: ``doc_id, n_tokens,
    ids_sha256, decoded_sha256`` and, with ``keep_ids``, ``ids`` (binary,
    little-endian unsigned 32-bit).  A NULL text counts as empty and has no ids.
    Other columns are ignored; an empty table gives an empty result."""
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
              ("decoded_sha256", pa.string())] + [("ids", pa.binary())] * keep_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                all_ids = [bpe.encode(text.as_py()) for text in part.column(1)]
                columns = [part.column(0), pa.array([len(ids) // 4 for ids in all_ids], pa.int64()),
                           pa.array([hashlib.sha256(ids).hexdigest() for ids in all_ids], pa.string()),
                           pa.array([hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in all_ids], pa.string())]
                yield pa.record_batch(columns + [pa.array(all_ids, pa.binary())] * keep_ids, schema=pa.schema(fields))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(encoded, schema))
