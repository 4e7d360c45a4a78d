"""Functions on Arrow arrays: few Python objects at once, and the same values as row by row."""

from __future__ import annotations

import pyarrow as pa

from lexforge.functions.arrays import ROWS_AT_ONCE, lists_like, map_texts, map_tokens
from lexforge.functions.text import decode_references_py, strip_markup_py


def test_tokens_become_python_strings_once_each():
    rows = [["a", "b", "a"], None, [], ["b"] * 50, ["é", "a"]] * ROWS_AT_ONCE
    langs = (["en", "de", None] * len(rows))[:len(rows)]
    sizes = []

    def step(lang, distinct):
        sizes.append(len(distinct))
        return [f"{lang}:{t}" for t in distinct]

    # A slice, as its offsets don't begin at 0.
    got = map_tokens(step, pa.array(rows, pa.list_(pa.string())).slice(1), pa.array(langs, pa.string()).slice(1))
    assert got.to_pylist() == [None if r is None else [f"{lang}:{t}" for t in r] for r, lang in zip(rows, langs)][1:]
    assert max(sizes) == 3 and sum(sizes) <= 5 * 3 * 3
    for few in ([], [None], [[]]):
        assert map_tokens(step, pa.array(few, pa.list_(pa.string())), pa.array([None] * len(few), pa.string())).to_pylist() == few


def test_texts_and_lists_keep_nulls():
    texts = ["<b>x</b> &amp; y", None, "", "é"] * ROWS_AT_ONCE
    step = lambda t: decode_references_py(strip_markup_py(t))
    assert map_texts(step, pa.array(texts)).to_pylist() == [step(t) for t in texts]
    assert map_texts(step, pa.array([], pa.string())).to_pylist() == []
    assert lists_like(pa.array([["a"], None, [], ["b", "c"]]), pa.array([1, 2, 3])).to_pylist() == [[1], None, [], [2, 3]]
