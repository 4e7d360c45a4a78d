"""Fast token ids of whole texts from a rank file."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import tiktoken

from lexforge.llm.bpe import SPACE, read_ranks

# The usual split pattern without its look-ahead, which slows matching several times.
# What the look-ahead does, leaving the last white space of a run to the next word, is
# done by cutting the text there first.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_RUN = re.compile(f"[{SPACE}]{{2,}}(?=[^{SPACE}])")


@lru_cache(maxsize=1)
def encoder(ranks_file: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content; one for all tasks of a worker process."""
    return tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=read_ranks(ranks_file), special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``; the text of a special token is ordinary text."""
    ids: list[int] = []
    start = 0
    for run in _RUN.finditer(text):
        ids += encoding.encode_ordinary(text[start:run.end() - 1])
        start = run.end() - 1
    return ids + encoding.encode_ordinary(text[start:]) if start else encoding.encode_ordinary(text)


def id_array(ids: list[int], end_id: int, dtype: str = "<u4") -> np.ndarray:
    """``ids`` and the id that ends a document."""
    return np.array([*ids, end_id], dtype)
