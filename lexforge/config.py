"""Settings shared by the cleaning and tokenizing jobs.

Every setting that changes results lives in a frozen dataclass so that it can be
recorded beside saved outputs and compared on reuse.
"""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass

# Reserved vocabulary entries, in id order: padding, unknown, sequence start and end.
RESERVED_TOKENS = ("<pad>", "<unk>", "<start>", "<end>")
PAD_ID, UNK_ID, START_ID, END_ID = 0, 1, 2, 3
START_TOKEN, END_TOKEN = "<start>", "<end>"

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class CleanSettings:
    """How a corpus is split and cleaned.

    ``test_ratio`` of the distinct split keys go to test and ``val_ratio`` of the
    rest to val.  ``frequent_k`` most frequent train tokens are removed after
    stop words.  Accent folding, word-form mapping and tag filtering are off by
    default.
    """

    seed: int = 42
    test_ratio: float = 0.2
    val_ratio: float = 0.2
    frequent_k: int = 10
    number_placeholder: str | None = None
    fold_accents: bool = False
    map_word_forms: bool = False
    keep_tags: tuple[str, ...] | None = None

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), sort_keys=True)


@dataclass(frozen=True)
class TokenizerSettings:
    """Vocabulary size, sequence lengths and batching for the id datasets."""

    max_vocab: int = 20_000
    input_length: int = 150
    target_length: int = 50
    batch_size: int = 32
    seed: int = 42
    keep_end: bool = True

    def to_dict(self) -> dict:
        d = dataclasses.asdict(self)
        d["reserved_tokens"] = {t: i for i, t in enumerate(RESERVED_TOKENS)}
        return d
