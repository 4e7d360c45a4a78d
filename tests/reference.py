"""Plain-Python definitions of the cleaning and labelling rules, row by row.

The Spark jobs are compared with these on whole test tables; nothing here is
used by the library.
"""

from __future__ import annotations

import hashlib
import html
import html.entities
import re
from collections import Counter

import pyarrow.parquet as pq
import regex

MARKUP = re.compile(r"<!--.*?-->|<script\b.*?</script[ \t\n\x0b\f\r]*>|<style\b.*?</style[ \t\n\x0b\f\r]*>"
                    r"|<[a-z/!][^>]*>", re.IGNORECASE | re.DOTALL | re.ASCII)
REFERENCE = re.compile(r"&(?:([A-Za-z][A-Za-z0-9]*)|#([0-9]+)|#[xX]([0-9A-Fa-f]+));")
PUNCT = regex.compile(r"[\p{P}\p{S}]")
DIGITS = regex.compile(r"\p{Nd}+")
SPACES = regex.compile(r"[\t\n\x0b\f\r\x85\p{Z}]+")
EDGE_SPACES = regex.compile(r"^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$")
RESERVED = {"<pad>", "<unk>", "<start>", "<end>"}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def unit_hash(salt: str, key, seed: int = 42) -> int:
    text = "" if key is None else str(key)
    return int(hashlib.md5(f"{seed}:{salt}:{text}".encode("utf-8")).hexdigest()[:8], 16)


def split_of(key) -> str:
    b = unit_hash("split", key) % 10000
    return "test" if b < 2000 else "val" if b < 3600 else "train"


def decode(text: str) -> str:
    def one(m):
        if m.group(1) is not None:
            return html.entities.html5.get(m.group(1) + ";", m.group(0))
        return html.unescape(m.group(0))
    return REFERENCE.sub(one, text)


def strip_html(text):
    return None if text is None else decode(MARKUP.sub(" ", text))


def collapse(text):
    return None if text is None else SPACES.sub(" ", text).strip(" ")


def base_clean(text):
    if text is None:
        return None
    t = strip_html(text).lower()
    t = PUNCT.sub(" ", t)
    t = DIGITS.sub(" ", t)
    return collapse(t)


def tokens(text):
    return None if text is None else [t for t in text.split(" ") if t]


def norm(value):
    """Trimmed (Unicode white space), lower-cased; blank is None."""
    if value is None:
        return None
    v = EDGE_SPACES.sub("", value).lower()
    return v or None


def stop_lists(folder: str) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for r in load(folder, "stop_words"):
        lang, word = norm(r["lang"]), norm(r["word"])
        if lang and word:
            out.setdefault(lang, set()).add(word)
    return out


def before_frequent(text, lang, stops):
    toks = tokens(base_clean(text))
    if toks is None:
        return None
    words = stops.get(norm(lang), set())
    return [t for t in toks if t not in words]


def top_k(counter: Counter, k: int) -> list[tuple[str, int]]:
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]


def frequent_words(rows, stops, k=10) -> list[str]:
    c = Counter()
    for r in rows:
        if split_of(r["text"]) == "train":
            c.update(before_frequent(r["text"], r["lang"], stops) or [])
    return [t for t, _ in top_k(c, k)]


def finish(toks, frequent):
    if toks is None:
        return None
    drop = set(frequent)
    return " ".join(["<start>"] + [t for t in toks if t not in drop and t not in RESERVED] + ["<end>"])


def clean_corpus(folder: str) -> list[tuple]:
    """(rec_id, doc_key, split, text, label, label_id) per raw row."""
    rows = load(folder, "raw_records")
    stops = stop_lists(folder)
    freq = frequent_words(rows, stops)
    labels = sorted({norm(r["label"]) for r in rows
                     if split_of(r["text"]) == "train" and norm(r["label"]) is not None},
                    key=lambda s: s.encode("utf-8"))
    ids = {lab: i for i, lab in enumerate(labels)}
    out = []
    for r in rows:
        split = split_of(r["text"])
        if split == "test":
            out.append((r["rec_id"], r["doc_key"], split, r["text"], r["label"], None))
        else:
            text = finish(before_frequent(r["text"], r["lang"], stops), freq)
            out.append((r["rec_id"], r["doc_key"], split, text, r["label"], ids.get(norm(r["label"]))))
    return out


def vocabulary(corpus: list[tuple], max_size: int = 20_000) -> list[str]:
    c = Counter()
    for _, _, split, text, _, _ in corpus:
        if split == "train" and text is not None:
            c.update(t for t in text.split(" ") if t and t not in ("<start>", "<end>"))
    return ["<pad>", "<unk>", "<start>", "<end>"] + [t for t, _ in top_k(c, max_size - 4)]


def subsequence(pattern: str, text) -> bool:
    if text is None:
        return False
    it = iter(text)
    return all(ch in it for ch in pattern)
