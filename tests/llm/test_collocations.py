"""Phrases against a count of every run of words."""

from __future__ import annotations

import glob
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lexforge.llm.collocations import collocations, phrase_counts, window_counts
from lexforge.session import shared_root
from tests.llm.documents import CLASHING, odd_rows, table_rows


def expected(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    inner = Counter()
    for (lang, words), n in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, words[i:i + k])
                inner[part] = max(inner[part], n)
    found = []
    for (lang, words), a in frequent.items():
        if 100 * inner[lang, words] >= 100 * a:
            continue
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k in range(1, len(words))
                                    for x, y in [(counts[lang, words[:k]], counts[lang, words[k:]])])
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def text_rows(data_root: str, source: str) -> list[tuple[str | None, str | None]]:
    if source == "empty":
        return []
    if source == "made up":
        rng = random.Random(3)
        words = ["Ka", "lo", "mi", "\x1cne", "É", "é", "漢", "a\xa0b", "x" * 300]
        return [(rng.choice(["en", "de", None, "und", ""]), "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ". ", "\r\n", "!"])
                                                                   for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows = odd_rows() if source == "odd rows" else table_rows(f"{data_root}/{source}")
    return [(["en", "fr", None][(i or 0) % 3], text) for i, text in rows]


@pytest.mark.parametrize("source, least, top", [("made up", 2, 100_000), ("odd rows", 5, 2000), ("odd", 3, 50), ("sf0.01", 100, 2000), ("empty", 100, 2000)])
def test_phrases(spark, data_root, source, least, top):
    rows = text_rows(data_root, source)
    schema = "lang string, text string, " + ", ".join(f"{c} string" for c in [*CLASHING, "words", "n", "k"])
    docs = spark.createDataFrame([(*r, *"?" * (len(CLASHING) + 3)) for r in rows], schema).repartition(3)
    got = [tuple(r) for r in collocations(docs, min_count=least, top=top).orderBy("lang", "rank").collect()]
    assert got == sorted(expected(rows, least, top))


def test_batches_of_text_lie_in_files_of_their_own(spark):
    """Spark reads many rows of one file at once, and each of these holds megabytes."""
    folders = lambda: set(glob.glob(f"{shared_root(spark).removeprefix('file:')}/lexforge/*"))
    before = folders()
    docs = spark.createDataFrame([(lang, "a b c a b c") for lang in ("en", "de", "fr")], "lang string, text string").coalesce(1)
    assert phrase_counts(docs, min_count=2).where("size(words) = 3").count() == 3
    files = [f for folder in folders() - before for f in glob.glob(f"{folder}/*.parquet")]
    assert sum(pq.read_metadata(f).num_rows for f in files) == 15
    assert all(pq.read_metadata(f).num_rows <= 1 for f in files)


@pytest.mark.parametrize("batches", [1, 40])
def test_a_window_is_one_row_however_many_tasks_hold_it(spark, batches):
    rows = [(i, lang, ["a", "b", "c"], [1, 2, 2, 3], [5, 7]) for i in range(batches) for lang in ("en", "de")]
    closed = spark.createDataFrame(rows, "batch long, lang string, words array<string>, closed array<int>, times array<long>").repartition(8)
    got = sorted(tuple(r) for r in window_counts(closed, 3).collect())
    assert got == [(lang, first, second, "", "", "", n * batches) for lang in ("de", "en") for first, second, n in (("a", "b", 5), ("b", "c", 7))]
