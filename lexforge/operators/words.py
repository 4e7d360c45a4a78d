"""Word-list steps on token arrays: stop words, frequent words, word forms and
part-of-speech tags.

Word lists are small, fixed tables.  They are fitted or normalized with Spark,
brought to the driver behind a size check, and applied per row:

* membership tests (stop words, frequent words) become literal ``IN`` sets
  inside ``filter`` lambdas, which Spark evaluates as hash-set lookups in the JVM;
* lookups that return a value (lemmas, tags) use a broadcast dictionary in a
  vectorized Arrow UDF, which keeps the job narrow: no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from lexforge.functions.arrays import map_tokens
from lexforge.functions.text import normalize_lang, token_rows, trim_white_space
from lexforge.operators.common import MAX_SMALL_TABLE_ROWS, collect_bounded
from lexforge.session import ensure_importable

DEFAULT_TAG = "NOUN"
# The universal part-of-speech tags of the lexicon.
UNIVERSAL_TAGS = ("NOUN", "VERB", "ADJ", "ADV", "DET", "ADP", "PRON", "CONJ", "NUM", "PRT")
CONTENT_TAGS = ("NOUN", "VERB", "ADJ", "ADV")


# ---------------------------------------------------------------- stop words
def normalized_stop_words(stop_words: DataFrame) -> DataFrame:
    """(lang, word) trimmed and lower-cased, repeats removed."""
    return (
        stop_words.select(normalize_lang("lang").alias("lang"),
                          F.lower(trim_white_space("word")).alias("word"))
        .where(F.col("lang").isNotNull() & F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )


def word_lists(normalized: DataFrame, limit: int = MAX_SMALL_TABLE_ROWS) -> dict[str, tuple[str, ...]]:
    """Per-language word tuples from a normalized (lang, word) table."""
    out: dict[str, list[str]] = {}
    for r in collect_bounded(normalized.select("lang", "word"), limit, "stop-word list"):
        out.setdefault(r["lang"], []).append(r["word"])
    return {k: tuple(sorted(v)) for k, v in sorted(out.items())}


# Word lists up to this many words become literal IN sets in the plan; larger
# ones are broadcast once and applied in a vectorized UDF.
INLINE_WORD_LIMIT = 50_000


def remove_stop_words(tokens: Column, lang: Column, lists: Mapping[str, tuple[str, ...]]) -> Column:
    """Drop tokens listed for the row's language; an unknown language drops nothing.

    ``lang`` must already be normalized (see ``normalize_lang``).  The language
    is matched once per row, and each branch filters with a literal word set,
    so the per-token work is one hash-set lookup."""
    if sum(len(w) for w in lists.values()) > INLINE_WORD_LIMIT:
        return _drop_listed_broadcast(tokens, lang, {k: frozenset(v) for k, v in lists.items()})
    out = None
    for code, words in lists.items():
        if not words:
            continue
        kept = remove_words(tokens, words)
        out = F.when(lang == code, kept) if out is None else out.when(lang == code, kept)
    return tokens if out is None else out.otherwise(tokens)


def _drop_listed_broadcast(tokens: Column, lang: Column | None, lists: dict) -> Column:
    spark = SparkSession.getActiveSession()
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(lists)

    @arrow_udf(ArrayType(StringType()))
    def unlisted_udf(toks: pa.Array, langs: pa.Array) -> pa.Array:
        def unlisted(code: str | None, distinct: list[str]) -> list[str | None]:
            words = bc.value.get(code, frozenset())
            return [None if t in words else t for t in distinct]
        return map_tokens(unlisted, toks, langs)

    return F.filter(unlisted_udf(tokens, F.lit("") if lang is None else lang), lambda t: t.isNotNull())


# ------------------------------------------------------------ frequent words
def fit_frequent_words(df: DataFrame, tokens: str, k: int) -> list[tuple[str, int]]:
    """The ``k`` tokens with most occurrences, ties by token ascending.

    One aggregation with map-side partial counts (a hot token such as 'the'
    is combined before the shuffle), then a bounded top-k."""
    if k <= 0:
        return []
    top = (
        token_rows(df, F.col(tokens))
        .groupBy("token").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("token"))
        .limit(k)
        .collect()
    )
    return [(r["token"], int(r["n"])) for r in top]


def remove_words(tokens: Column, words) -> Column:
    """Drop the listed tokens, keeping the others in order with repeats."""
    words = tuple(words)
    if not words:
        return tokens
    if len(words) > INLINE_WORD_LIMIT:
        return _drop_listed_broadcast(tokens, None, {"": frozenset(words)})
    return F.filter(tokens, lambda t: ~t.isin(*words))


# ----------------------------------------------------------------- lexicons
def word_form_table(word_forms: DataFrame, limit: int = MAX_SMALL_TABLE_ROWS) -> dict[str, dict[str, str]]:
    """lang -> {form: lemma}; a form with several lemmas takes the smallest."""
    rows = collect_bounded(
        word_forms.select(normalize_lang("lang").alias("lang"), "form", "lemma")
        .where(F.col("lang").isNotNull())
        .groupBy("lang", "form").agg(F.min("lemma").alias("lemma")),
        limit, "word-form table")
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        out.setdefault(r["lang"], {})[r["form"]] = r["lemma"]
    return out


def tag_lexicon(word_tags: DataFrame, limit: int = MAX_SMALL_TABLE_ROWS) -> dict[str, tuple[dict, dict]]:
    """lang -> ({word: tag}, {suffix: tag}); an entry with several tags takes
    the smallest."""
    rows = collect_bounded(
        word_tags.select(normalize_lang("lang").alias("lang"), "entry", "kind", "tag")
        .where(F.col("lang").isNotNull() & F.col("kind").isin("word", "suffix"))
        .groupBy("lang", "kind", "entry").agg(F.min("tag").alias("tag")),
        limit, "tag lexicon")
    out: dict[str, tuple[dict, dict]] = {}
    for r in rows:
        words, suffixes = out.setdefault(r["lang"], ({}, {}))
        (words if r["kind"] == "word" else suffixes)[r["entry"]] = r["tag"]
    return out


def _tag_tokens(tokens, words: dict, suffixes: dict, max_suffix: int) -> list[str]:
    tags = []
    for tok in tokens:
        tag = words.get(tok)
        if tag is None:
            for length in range(min(len(tok) - 1, max_suffix), 0, -1):
                tag = suffixes.get(tok[-length:])
                if tag is not None:
                    break
        tags.append(tag if tag is not None else DEFAULT_TAG)
    return tags


def pos_tags(tokens: Column, lang: Column, lexicon: dict[str, tuple[dict, dict]],
             spark: SparkSession | None = None) -> Column:
    """Tag per token: the word entry, else the longest shorter suffix entry, else NOUN.

    ``lang`` must be normalized; unknown languages tag everything NOUN."""
    spark = spark or SparkSession.getActiveSession()
    ensure_importable(spark)
    prepared = {code: (w, s, max((len(x) for x in s), default=0)) for code, (w, s) in lexicon.items()}
    bc = spark.sparkContext.broadcast(prepared)

    @arrow_udf(ArrayType(StringType()))
    def tag_udf(toks: pa.Array, langs: pa.Array) -> pa.Array:
        return map_tokens(lambda code, distinct: _tag_tokens(distinct, *bc.value.get(code, ({}, {}, 0))), toks, langs)

    return tag_udf(tokens, lang)


def keep_tagged(tokens: Column, tags: Column, keep) -> Column:
    """Tokens whose tag is in ``keep``, in order with repeats."""
    keep = tuple(keep)
    if not keep:
        return F.filter(tokens, lambda t: F.lit(False))
    pairs = F.arrays_zip(tokens.alias("token"), tags.alias("tag"))
    return F.transform(F.filter(pairs, lambda p: p["tag"].isin(*keep)), lambda p: p["token"])


def map_word_forms(tokens: Column, lang: Column, forms: dict[str, dict[str, str]],
                   spark: SparkSession | None = None) -> Column:
    """Replace each token by its lemma for the row's language, once."""
    spark = spark or SparkSession.getActiveSession()
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(forms)

    @arrow_udf(ArrayType(StringType()))
    def lemma_udf(toks: pa.Array, langs: pa.Array) -> pa.Array:
        def lemmas(code: str | None, distinct: list[str]) -> list[str]:
            own = bc.value.get(code, {})
            return [own.get(t, t) for t in distinct]
        return map_tokens(lemmas, toks, langs)

    return lemma_udf(tokens, lang)
