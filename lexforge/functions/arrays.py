"""Helpers for functions that run in Python on Arrow arrays.

Spark hands a Python worker up to 10,000 rows at once, and each core can have several
workers.  A token takes a few bytes in an Arrow array but over 50 as a Python string, so
only a few rows, or only distinct tokens, become Python objects at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_AT_ONCE = 500


def in_parts(step: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """``step`` on a few rows at a time, as one array."""
    return pa.concat_arrays([step(*(c.slice(at, ROWS_AT_ONCE) for c in columns))
                             for at in range(0, max(len(columns[0]), 1), ROWS_AT_ONCE)])


def map_texts(step: Callable[[str | None], str | None], texts: pa.Array) -> pa.Array:
    """``step`` on each text."""
    return in_parts(lambda part: pa.array([step(t) for t in part.to_pylist()], pa.string()), texts)


def lists_like(lists: pa.Array, values: pa.Array) -> pa.Array:
    """Lists as long as ``lists``, NULL where those are, with other values."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values, mask=pc.is_null(lists))


def map_tokens(step: Callable[[str | None, list[str]], list[str]], tokens: pa.Array, langs: pa.Array) -> pa.Array:
    """Replace tokens by what ``step`` gives for a language and its distinct tokens."""
    def run(tokens: pa.Array, langs: pa.Array) -> pa.Array:
        words, codes = langs.dictionary_encode("encode"), tokens.flatten().dictionary_encode("encode")
        lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        size = max(len(codes.dictionary), 1)
        pairs, place = np.unique(np.repeat(words.indices.to_numpy().astype(np.int64), lengths) * size + codes.indices.to_numpy(),
                                 return_inverse=True)
        found: list[str] = []
        for i, lang in enumerate(words.dictionary.to_pylist()):
            own = pairs[(pairs >= i * size) & (pairs < (i + 1) * size)] - i * size
            found += step(lang, codes.dictionary.take(pa.array(own)).to_pylist())
        return lists_like(tokens, pa.array(found, pa.string()).take(pa.array(place)))
    return in_parts(run, tokens, langs)
