"""Aligned tokens against the tokenizer libraries and a walk over every byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexforge.llm.alignment import align_documents, piece_tokens, word_starts
from tests.llm.documents import frame, odd_rows, table_rows

FOLDER = os.environ["TOKENIZER_DIR"]
A = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
TEXTS = st.text(st.one_of(st.sampled_from("aeinrst   \n\t\r'sABé漢1.,;}<>!\xa0\x1c ▁"), st.characters(exclude_categories=["Cs"])), min_size=1, max_size=40)


def file(name: str) -> bytes:
    with open(os.path.join(FOLDER, name), "rb") as f:
        return f.read()


RANKS, MODEL = file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary of A."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


LETTERS = byte_letters()


def tokens(text: str) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    a = [(i, bytes(LETTERS[c] for c in A.id_to_token(i))) for i in A.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if B.is_byte(i) else p.replace("▁", " ").encode()) for i in B.encode(text) for p in [B.id_to_piece(i)]]
    return a, b


def expected(rows: list[tuple]) -> Counter:
    found, counts = [], Counter()
    for doc_id, text in rows:
        a, b = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            found.append((doc_id, 0, 0, [], []))
            continue
        owners = [[i for i, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        links = [(a[x][0], b[y][0]) for x, y in dict.fromkeys(zip(*owners))]
        groups, left = [([a[0][0]], [b[0][0]])], (0, 0)
        for x, y in zip(*owners):
            if x != left[0] and y != left[1]:
                groups.append(([], []))
            for side, place, old in ((0, x, left[0]), (1, y, left[1])):
                if place != old:
                    groups[-1][side].append((a, b)[side][place][0])
            left = (x, y)
        counts.update(links)
        found.append((doc_id, len(a), len(b), groups, links))
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    text_of = lambda groups: ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
    return Counter((doc_id, n_a, n_b, len(groups), len(links), hashlib.sha256(text_of(groups).encode()).hexdigest() if groups else "",
                    sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for doc_id, n_a, n_b, groups, links in found)


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_texts_can_be_cut_where_words_start(text):
    import numpy as np

    data = (" " + text).encode()
    side, apart = piece_tokens(MODEL)
    starts = [0, *word_starts(np.frombuffer(data, np.uint8), np.array([len(data)]))]
    parts = [data[x:y].decode() for x, y in zip(starts, [*starts[1:], len(data)])]
    assert apart
    assert sum(side.encode(parts), []) == B.encode(text)
    assert [i for p in parts for i in A.encode(p, add_special_tokens=False).ids] == A.encode(" " + text, add_special_tokens=False).ids


@pytest.mark.parametrize("source", ["odd rows", "odd", "special", "empty"])
def test_aligned_documents(spark, data_root, source):
    special = [(1, "a<|endoftext|>b</s> <s><unk>"), (2, "kept ▁ not"), (3, " "), (4, "   lead and trail  "), (5, None), (6, "a\r\n b;\r\n")]
    rows = {"odd rows": odd_rows, "odd": lambda: table_rows(f"{data_root}/odd"), "special": lambda: special, "empty": list}[source]()
    got = align_documents(frame(spark, rows), RANKS, MODEL).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert Counter(map(tuple, got.collect())) == expected(rows)
