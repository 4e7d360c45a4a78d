"""Token ids against the tokenizer libraries, packing against its own rules."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from lexforge.llm import packing
from lexforge.llm.bpe import SPLIT_PATTERN, ByteBpe, encode_documents, read_ranks
from lexforge.llm.token_files import count_tokens
from lexforge.llm.token_ids import encoder, token_ids
from tests.llm.documents import frame, odd_rows, table_rows


def ranks(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


MULTI, ENGLISH = ranks("byte_bpe_multi_50k.tiktoken"), ranks("byte_bpe_50k.tiktoken")
BPE = ByteBpe(read_ranks(MULTI))
REFERENCE = tiktoken.Encoding("multi", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(MULTI), special_tokens={})
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
LIBRARY.encode_special_tokens = True
TEXTS = st.text(st.one_of(st.sampled_from("aeinrst  \n\t'sABé漢1.,!\xa0\x1c"), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encoding_equals_the_library(text):
    ids = BPE.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == REFERENCE.encode_ordinary(text)
    assert BPE.decode(ids) == text.encode()


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_fast_ids_equal_the_library(text):
    assert token_ids(encoder(ENGLISH), text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_one_long_piece():
    text = "".join("abcdefghijklmnopqrstuvwxyz"[i * i % 26] for i in range(20_000))
    assert np.frombuffer(BPE.encode(text), "<u4").tolist() == REFERENCE.encode_ordinary(text)


@pytest.mark.parametrize("source", ["odd rows", "odd", "empty"])
def test_encoded_documents(spark, data_root, source):
    rows = {"odd rows": odd_rows, "odd": lambda: table_rows(f"{data_root}/odd"), "empty": list}[source]()
    want = Counter()
    for i, text in rows:
        ids = np.array(REFERENCE.encode_ordinary(text or ""), "<u4").tobytes()
        want[(i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest(), ids)] += 1
    got = encode_documents(frame(spark, rows), MULTI).collect()
    assert Counter((*r[:4], bytes(r.ids)) for r in got) == want


@pytest.mark.parametrize("source", ["odd rows", "sf0.01", "empty"])
def test_packed_documents(spark, data_root, source):
    rows = {"odd rows": odd_rows, "sf0.01": lambda: table_rows(f"{data_root}/sf0.01"), "empty": list}[source]()
    want = Counter()
    for i, text in rows:
        ids = [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for piece, end in enumerate(range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)):
            want[(i, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes()))] += 1
            start = end
    got = packing.pack_documents(frame(spark, rows), ENGLISH).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    if rows:
        assert len(sequences) <= 1.01 * packing.fewest_bins(np.array([r.length for r in got]), 1024) + 1


def test_sequences_can_be_built_from_the_pipeline_result(spark, data_root):
    rows, want = odd_rows(), Counter()
    for i, text in rows:
        ids = [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        want.update((i, start, tuple(ids[start:end])) for start, end in zip(cuts, cuts[1:]))
    sequences, places = defaultdict(list), []
    for r in sorted(corpus_pipeline.pack_sequences(spark, frame(spark, rows), data_root).collect(), key=lambda r: r.offset):
        assert len(sequences[r.sequence_id]) == r.offset
        sequences[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
        places.append(r)
    assert max(map(len, sequences.values())) <= 1024
    assert Counter((r.doc_id, r.start, tuple(sequences[r.sequence_id][r.offset:r.offset + r.length])) for r in places) == want


def test_evolution_fills_bins_that_best_fit_leaves_open():
    rng = np.random.default_rng(1)
    lengths = []
    for _ in range(60):  # triples that fill a bin exactly
        a = int(rng.integers(260, 480))
        b = int(rng.integers(260, 1000 - a - 200))
        lengths += [a, b, 1000 - a - b]
    greedy = packing.best_fit(lengths, sorted(range(180), key=lambda x: -lengths[x]), 1000, [])
    best = packing.evolved(lengths, 1000, [greedy], 60, 1)[0]
    assert sorted(x for b in best for x in b) == list(range(180))
    assert all(sum(lengths[x] for x in b) <= 1000 for b in best)
    assert 60 <= len(best) <= len(greedy)


def test_islands_continue_where_best_fit_is_not_enough(spark, monkeypatch):
    monkeypatch.setattr(packing, "fewest_bins", lambda lengths, capacity: 1)  # never met: all epochs run
    got = packing.pack_documents(frame(spark, odd_rows()[:80]), ENGLISH).collect()
    assert len(got) >= 80 and all(r.offset + r.length <= 1024 for r in got)


def test_token_files(spark, tmp_path):
    rng = np.random.default_rng(2)
    folder, want = tmp_path / "ids", []
    (folder / "more").mkdir(parents=True)
    for name, n in (("a", 5000), ("b", 1), ("more/c", 777), ("empty", 0), ("ends", 64)):
        ids = rng.integers(1, 30, n).astype("<u2")
        ids[ids < 3] = 0
        if name == "ends":
            ids[:] = 0
        (folder / name).write_bytes(ids.tobytes() + b"\1" * (name == "b"))
        start = count = 0
        for end in np.flatnonzero(ids == 0).tolist():
            want.append((name, count, start, end - start, True))
            start, count = end + 1, count + 1
        if start < n:
            want.append((name, count, start, n - start, False))
    got = count_tokens(spark, str(folder), 0, block_bytes=128).collect()
    assert Counter((r.file.split("/ids/")[1], *r[1:]) for r in got) == Counter(want)
