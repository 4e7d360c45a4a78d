"""Column functions for cleaning text.

Each function maps a string ``Column`` to a string ``Column`` (or to a token
array) with built-in Spark expressions, so the work stays in the JVM and inside
whole-stage code generation.  NULL input gives NULL output; no step drops rows.
Markup removal with character-reference decoding, and accent folding, run in
Python as vectorized Arrow UDFs: Spark has no HTML unescape function and no
Unicode normalization, and a regular expression takes quadratic time on
unclosed markup.
"""

from __future__ import annotations

import html
import html.entities
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from lexforge.config import RESERVED_TOKENS, START_TOKEN, END_TOKEN
from lexforge.functions.arrays import map_texts
from lexforge.session import ensure_importable

# What opens markup: a comment, a script or style block, or a tag (< then a letter, / or !).
MARKUP_START = re.compile(r"<(?:(!--)|((?ai:script))\b|((?ai:style))\b|[A-Za-z/!])")
# What ends a comment, a script and a style block.
BLOCK_ENDS = tuple(re.compile(p, re.ASCII | re.IGNORECASE) for p in ("-->", r"</script\s*>", r"</style\s*>"))
# The highest code point has seven decimal digits.
MAX_REFERENCE_DIGITS = 7
# Unicode punctuation (Pc Pd Ps Pe Pi Pf Po) and symbols (Sm Sc Sk So).
PUNCTUATION = r"[\p{P}\p{S}]"
# A run of decimal digits in any script (category Nd).
DIGIT_RUN = r"\p{Nd}+"
# The Unicode White_Space characters: tab, LF, VT, FF, CR, next line and the
# space, line and paragraph separators.
WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
# Character references: & then an entity name, #digits or #x hex digits, then ;.
CHAR_REFERENCE = re.compile(r"&(?:([A-Za-z][A-Za-z0-9]*)|#([0-9]+)|#[xX]([0-9A-Fa-f]+));")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _reference_value(m: re.Match) -> str:
    name = m.group(1)
    if name is not None:
        return html.entities.html5.get(name + ";", m.group(0))
    # Numeric references follow the HTML rules for invalid code points.
    digits = (m.group(2) or m.group(3)).lstrip("0") or "0"
    if len(digits) > MAX_REFERENCE_DIGITS:
        return "\ufffd"
    return html.unescape(f"&#{'' if m.group(2) else 'x'}{digits};")


def decode_references_py(text: str | None) -> str | None:
    """Decode each character reference in ``text`` once (plain Python)."""
    if text is None or "&" not in text:
        return text
    return CHAR_REFERENCE.sub(_reference_value, text)


def strip_markup_py(text: str | None) -> str | None:
    """Replace comments, script/style blocks and tags with one space each (plain Python).

    An unclosed block counts as a tag.  Once an end was not found it is not searched for
    again, so the time is linear in the text's length."""
    if text is None or "<" not in text:
        return text
    kept, at, absent = [], 0, set()
    while start := MARKUP_START.search(text, at):
        kind, end = start.lastindex, 0
        if kind and kind not in absent:
            closing = BLOCK_ENDS[kind - 1].search(text, start.end())
            if closing:
                end = closing.end()
            else:
                absent.add(kind)
        end = end or text.find(">", start.start() + 2) + 1
        if not end:
            break
        kept.append(text[at:start.start()])
        at = end
    return " ".join([*kept, text[at:]])


@arrow_udf(StringType())
def _strip_html_udf(texts: pa.Array) -> pa.Array:
    return map_texts(lambda t: decode_references_py(strip_markup_py(t)), texts)


def strip_html(c: Column | str) -> Column:
    """Remove markup, then decode character references (&amp; &#39; &#x41; ...) once."""
    ensure_importable()
    return _strip_html_udf(_col(c))


def lowercase(c: Column | str) -> Column:
    """Locale-independent full Unicode lower-casing."""
    return F.lower(_col(c))


def remove_punctuation(c: Column | str) -> Column:
    """Replace every punctuation mark and symbol with one space."""
    return F.regexp_replace(_col(c), PUNCTUATION, " ")


def _java_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def handle_numbers(c: Column | str, placeholder: str | None = None) -> Column:
    """Replace each run of decimal digits with a space or ' placeholder '."""
    repl = " " if placeholder is None else f" {placeholder} "
    return F.regexp_replace(_col(c), DIGIT_RUN, _java_replacement(repl))


def collapse_whitespace(c: Column | str) -> Column:
    """Turn each white-space run into one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITE_SPACE + "+", " "))


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalize_lang(c: Column | str) -> Column:
    """A language code trimmed and lower-cased; blank becomes NULL."""
    v = F.lower(trim_white_space(c))
    return F.when(v != "", v)


def fold_accents_py(text: str | None) -> str | None:
    """Decompose, drop combining marks (Mn), recompose, and write ß as ss (plain Python)."""
    if text is None or text.isascii():
        return text
    kept = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return unicodedata.normalize("NFC", kept).replace("ß", "ss")


@arrow_udf(StringType())
def _fold_accents_udf(texts: pa.Array) -> pa.Array:
    return map_texts(fold_accents_py, texts)


def fold_accents(c: Column | str) -> Column:
    """Remove accents and other combining marks; write ß as ss; keep case."""
    ensure_importable()
    return _fold_accents_udf(_col(c))


def split_tokens(c: Column | str) -> Column:
    """Tokens of collapsed text: split at spaces, no empty tokens; '' gives []."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def join_tokens(tokens: Column) -> Column:
    """Tokens joined by single spaces; a NULL array gives NULL."""
    return F.array_join(tokens, " ")


def without_markers(tokens: Column) -> Column:
    """Drop reserved tokens (<pad> <unk> <start> <end>, exact match)."""
    return F.filter(tokens, lambda t: ~t.isin(*RESERVED_TOKENS))


def wrap_markers(tokens: Column) -> Column:
    """Remove reserved tokens, then put <start> first and <end> last."""
    return F.concat(F.array(F.lit(START_TOKEN)), without_markers(tokens), F.array(F.lit(END_TOKEN)))


def add_special_tokens(c: Column | str) -> Column:
    """Collapse white space, remove markers present and wrap in <start> ... <end>."""
    return join_tokens(wrap_markers(split_tokens(collapse_whitespace(c))))


def token_rows(df, tokens: Column, *keep: str, alias: str = "token"):
    """One row per token of ``tokens`` (an array column), keeping ``keep``.

    Uses ``explode_outer`` and drops its NULL rows afterwards: a plain
    ``explode`` lets the optimizer infer a non-empty-array filter and push it
    below the projection, which evaluates the whole cleaning chain twice."""
    return df.select(*keep, F.explode_outer(tokens).alias(alias)).where(F.col(alias).isNotNull())


def content_tokens(text: Column | str) -> Column:
    """Tokens of cleaned text split at spaces, without <start> and <end>."""
    return F.filter(split_tokens(text), lambda t: ~t.isin(START_TOKEN, END_TOKEN))


def base_clean(c: Column | str, number_placeholder: str | None = None) -> Column:
    """The character-level cleaning steps, in order: markup, case, punctuation,
    numbers, white space."""
    out = strip_html(c)
    out = lowercase(out)
    out = remove_punctuation(out)
    out = handle_numbers(out, number_placeholder)
    return collapse_whitespace(out)


def subsequence_regex(pattern: str) -> str:
    """A linear-time Java regex that finds ``pattern`` as a subsequence.

    Each character is reached by a possessive run of other characters, which is
    the greedy left-to-right scan: no backtracking, one pass over the text.
    """
    parts = [r"\A"]
    for ch in pattern:
        code = f"\\x{{{ord(ch):X}}}"
        parts.append(f"[^{code}]*+{code}")
    return "".join(parts)


def is_subsequence(text: Column | str, pattern: str) -> Column:
    """True when the characters of ``pattern`` occur in ``text`` in order."""
    return _col(text).rlike(subsequence_regex(pattern))


def is_subsequence_py(pattern: str, text: str | None) -> bool | None:
    """Reference definition of the subsequence test, for tests."""
    if text is None:
        return None
    it = iter(text)
    return all(ch in it for ch in pattern)
