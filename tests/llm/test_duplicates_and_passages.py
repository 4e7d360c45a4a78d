"""Exact, near and partial duplicates against plain row-by-row definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexforge.llm.exact_dedup import exact_duplicates
from lexforge.llm.near_dedup import common_shingles, linked, near_duplicates
from lexforge.llm.repeated_passages import remove_repeated_passages
from tests.llm.documents import frame, odd_rows, table_rows


def last(i):
    return (i is None, i or 0)


def sha(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


@pytest.fixture(params=["odd rows", "sf0.01", "odd", "empty"])
def rows(request, data_root):
    if request.param == "odd rows":
        return odd_rows()
    return [] if request.param == "empty" else table_rows(f"{data_root}/{request.param}")


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = Counter()
    for text, ids in groups.items():
        ids.sort(key=last)
        want.update((i, ids[0], len(ids), n == 0, sha(text)) for n, i in enumerate(ids))
    assert Counter(map(tuple, exact_duplicates(frame(spark, rows)).collect())) == want


def test_exact_duplicates_across_many_partitions(spark):
    rows = [(i, "same") for i in range(300)] + [(1000 + i, f"other {i % 7}") for i in range(50)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_duplicates(frame(spark, rows)).where("text_sha256 = sha2('same', 256)").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.keep_id, r.group_size) for r in got} == {(0, 300)} and [r.doc_id for r in got if r.kept] == [0]


@pytest.mark.parametrize("size, threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicates(spark, rows, size, threshold):
    sets = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append((i, frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()))
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    with_word = defaultdict(list)
    known = [x for x in sets if x[0] is not None]
    for at, (i, s) in enumerate(known):
        shared = Counter(j for shingle in s for j in with_word[shingle])
        for j, common in shared.items():
            other_id, other = known[j]
            if common >= threshold * (len(s) + len(other) - common) - 1e-9 and root(i) != root(other_id):
                a, b = sorted((root(i), root(other_id)))
                parent[b] = a
        for shingle in s:
            with_word[shingle].append(at)
    want = Counter((i, len(s), root(i)) for i, s in known)
    got = near_duplicates(frame(spark, rows), shingle_words=size, threshold=threshold).where("doc_id IS NOT NULL").collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("fifth", [1, 5369, 10_001, 33_333])
def test_very_long_texts_at_exactly_the_threshold_are_linked(fifth):
    whole = np.arange(5 * fifth, dtype=np.uint64)
    most = whole[:4 * fifth]
    common = common_shingles([whole], [most, most[:-1]])
    assert common.tolist() == [[4 * fifth, 4 * fifth - 1]]
    assert linked(common, np.array([[5 * fifth, 5 * fifth]]), 0.8).tolist() == [[True, False]]


def test_repeated_passages(spark, rows):
    rows = [r for r in rows if r[0] is not None]
    size, first, unique = 20, {}, sorted(set(rows), key=lambda r: r[0])
    split = {r: (r[1] or "").encode().split() for r in unique}
    for r in unique:
        for k in range(len(split[r]) - size + 1):
            first.setdefault(tuple(split[r][k:k + size]), (r, k))
    want = Counter()
    for r, copies in Counter(rows).items():
        words = split[r]
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] != (r, k) for j in range(size)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[(r[0], len(words), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())] += copies
    assert Counter(map(tuple, remove_repeated_passages(frame(spark, rows)).collect())) == want
