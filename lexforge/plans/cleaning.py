"""The cleaning job: split, fit cleaning state on train, clean, encode labels,
save.

Steps per row, in order: strip_html, lowercase, remove_punctuation,
handle_numbers, collapse_whitespace, split into tokens, stop words of the row's
language, then the optional tag filter, word forms and accent folding, then the
frequent words fitted on train, then <start> / <end> markers.

State (frequent words, label table) is fitted on train rows only, so changing
val or test rows never changes train rows or fitted state.  Test rows keep
their raw text.

Frequent words can be counted only after all steps before them.  The tokens that
those steps give are therefore written once, and both fitting and the last
steps start from them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge import __version__
from lexforge.config import CleanSettings
from lexforge.functions.text import (base_clean, fold_accents, join_tokens, normalize_lang,
                                     split_tokens, wrap_markers)
from lexforge.operators.common import MAX_SMALL_TABLE_ROWS, collect_bounded
from lexforge.operators.labels import apply_label_table, normalize_label
from lexforge.operators.split import split_of
from lexforge.operators.words import (fit_frequent_words, keep_tagged, map_word_forms,
                                      normalized_stop_words, pos_tags, remove_stop_words,
                                      remove_words, tag_lexicon, word_form_table, word_lists)
from lexforge.session import staged
from lexforge.sources import splits as split_store

TOKENS = "_tokens"
OUTPUT_COLUMNS = ("rec_id", "doc_key", "split", "text", "label", "label_id")


@dataclass(frozen=True)
class CleanState:
    """Everything fitted on train that later splits and streams reuse."""

    settings: CleanSettings
    stop_words: dict[str, tuple[str, ...]]
    frequent: tuple[tuple[str, int], ...] = ()
    labels: tuple[str, ...] = ()
    word_forms: dict | None = None
    lexicon: dict | None = None
    extra: dict = field(default_factory=dict)

    @property
    def frequent_words(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.frequent)

    def label_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(lab, i) for i, lab in enumerate(self.labels)],
                                     "label string, label_id int")

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The state as small tables for saving beside the splits."""
        sw = [(lang, w) for lang, words in self.stop_words.items() for w in words]
        return {
            "stop_words": spark.createDataFrame(sw, "lang string, word string"),
            "frequent_words": spark.createDataFrame(
                [(i + 1, t, n) for i, (t, n) in enumerate(self.frequent)], "rank int, token string, n bigint"),
            "labels": self.label_df(spark),
        }

    @classmethod
    def load(cls, spark: SparkSession, directory: str, settings: CleanSettings) -> "CleanState":
        """Read the state saved by ``clean_corpus`` in ``directory``."""
        sw = split_store.load_state(spark, directory, "stop_words")
        fw = split_store.load_state(spark, directory, "frequent_words").orderBy("rank").collect()
        labs = split_store.load_state(spark, directory, "labels").orderBy("label_id").collect()
        return cls(settings=settings, stop_words=word_lists(sw),
                   frequent=tuple((r["token"], int(r["n"])) for r in fw),
                   labels=tuple(r["label"] for r in labs),
                   lexicon=None if settings.keep_tags is None else tag_lexicon(split_store.load_state(spark, directory, "word_tags")),
                   word_forms=word_form_table(split_store.load_state(spark, directory, "word_forms")) if settings.map_word_forms else None)


def stop_word_lists(stop_words: DataFrame | None) -> dict[str, tuple[str, ...]]:
    """Per-language stop-word tuples from a raw (lang, word) table."""
    return {} if stop_words is None else word_lists(normalized_stop_words(stop_words))


def tokens_before_frequent(text: Column, lang: Column, state: CleanState) -> Column:
    """Token array after every step that precedes frequent-word removal."""
    s = state.settings
    toks = split_tokens(base_clean(text, s.number_placeholder))
    toks = remove_stop_words(toks, lang, state.stop_words)
    if s.keep_tags is not None:
        if state.lexicon is None:
            raise ValueError("keep_tags needs the word_tags table")
        toks = keep_tagged(toks, pos_tags(toks, lang, state.lexicon), s.keep_tags)
    if s.map_word_forms:
        if state.word_forms is None:
            raise ValueError("map_word_forms needs the word_forms table")
        toks = map_word_forms(toks, lang, state.word_forms)
    if s.fold_accents:
        # A word form can hold spaces and is still one token; none holds a line end.
        folded = F.split(fold_accents(F.array_join(toks, "\n")), "\n")
        toks = F.filter(folded, lambda t: t != "")
    return toks


def finish_tokens(tokens: Column, state: CleanState) -> Column:
    """Frequent-word removal and markers, as cleaned text."""
    return join_tokens(wrap_markers(remove_words(tokens, state.frequent_words)))


def clean_text(text: Column, lang: Column, state: CleanState) -> Column:
    """The whole per-row cleaning with fitted state."""
    return finish_tokens(tokens_before_frequent(text, lang, state), state)


def with_tokens(rows: DataFrame, state: CleanState, *, clean_test: bool = False) -> DataFrame:
    """Write ``rows`` (with split) with ``_tokens``, what all steps before frequent words give.

    Only test rows keep ``text``; they get no tokens unless ``clean_test``."""
    is_test = F.col("split") == "test"
    tokens = tokens_before_frequent(F.col("text"), normalize_lang("lang"), state)
    return staged(rows.withColumn(TOKENS, tokens if clean_test else F.when(~is_test, tokens))
                  .withColumn("text", F.when(is_test, F.col("text"))), "tokens", "split")


def fit_clean_state(train: DataFrame, state: CleanState, *, label: str | None = "label") -> CleanState:
    """Fit frequent words (and the label table) on train rows of ``with_tokens``."""
    labels = state.labels
    if label is not None:
        rows = collect_bounded(train.select(normalize_label(label).alias("l"))
                               .where(F.col("l").isNotNull()).distinct(), MAX_SMALL_TABLE_ROWS, "label table")
        labels = tuple(sorted(r["l"] for r in rows))
    return replace(state, frequent=tuple(fit_frequent_words(train, TOKENS, state.settings.frequent_k)), labels=labels)


def with_split(raw: DataFrame, settings: CleanSettings, key: str = "text") -> DataFrame:
    return raw.withColumn("split", split_of(F.col(key), settings.seed, settings.test_ratio, settings.val_ratio))


def apply_clean_state(df: DataFrame, state: CleanState, *, clean_test: bool = False) -> DataFrame:
    """Cleaned corpus rows: train and val cleaned and label-encoded with the
    state; test rows keep raw text and get a NULL label_id unless
    ``clean_test`` (used by measures that compare splits).  Rows of
    ``with_tokens`` are finished from there."""
    spark = df.sparkSession
    cleaned = finish_tokens(F.col(TOKENS), state) if TOKENS in df.columns else clean_text(F.col("text"), normalize_lang("lang"), state)
    is_test = F.col("split") == "test"
    text = cleaned if clean_test else F.when(is_test, F.col("text")).otherwise(cleaned)
    out = df.withColumn("text", text).drop(TOKENS)
    out = apply_label_table(out, state.label_df(spark), "label", table_rows=len(state.labels))
    if not clean_test:
        out = out.withColumn("label_id", F.when(is_test, F.lit(None).cast("int")).otherwise(F.col("label_id")))
    return out


def clean_splits(raw: DataFrame, stop_words: DataFrame | None, settings: CleanSettings = CleanSettings(),
                 *, clean_test: bool = False, state: CleanState | None = None, word_tags: DataFrame | None = None,
                 word_forms: DataFrame | None = None) -> tuple[DataFrame, CleanState]:
    """Split and clean without saving: (rows with split, cleaned text and
    label_id, fitted state).  The settings ``keep_tags`` and ``map_word_forms``
    need their tables and raise without them."""
    rows = with_split(raw, settings)
    if state is None:
        base = CleanState(settings=settings, stop_words=stop_word_lists(stop_words),
                          lexicon=None if word_tags is None else tag_lexicon(word_tags),
                          word_forms=None if word_forms is None else word_form_table(word_forms))
        rows = with_tokens(rows, base, clean_test=clean_test)
        state = fit_clean_state(rows.where(F.col("split") == "train"), base)
    return apply_clean_state(rows, state, clean_test=clean_test), state


def clean_corpus(raw: DataFrame, stop_words: DataFrame | None, directory: str,
                 settings: CleanSettings = CleanSettings(), *, source: str = "", word_tags: DataFrame | None = None,
                 word_forms: DataFrame | None = None, inputs: str = "") -> DataFrame:
    """Split, fit on train, clean train and val, keep test raw, encode labels,
    save the three splits with the fitted state and a completion marker, and
    return the saved rows read back.  The marker records ``inputs``, a digest of
    the input rows."""
    spark = raw.sparkSession
    rows, state = clean_splits(raw.select("rec_id", "doc_key", "text", "lang", "label"), stop_words, settings, word_tags=word_tags, word_forms=word_forms)
    options = {name: df for name, df in (("word_tags", word_tags), ("word_forms", word_forms)) if df is not None}
    out = rows.select(*OUTPUT_COLUMNS)
    split_store.save_splits(out, directory, run_settings(settings, source, inputs), state=state.tables(spark) | options)
    return load_corpus(spark, directory)


def run_settings(settings: CleanSettings, source: str, inputs: str = "") -> dict:
    """What a saved run depends on: settings, input and the version of this package."""
    return {"clean": json.loads(settings.to_json()), "source": source, "inputs": inputs, "version": __version__}


def content_digest(df: DataFrame, columns: Sequence[str]) -> str:
    """A digest of all rows, whatever their order and partitioning."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(38,0)")) for salt in (1, 2)]
    return "/".join(str(v) for v in df.agg(F.count(F.lit(1)), *sums).first())


def load_corpus(spark: SparkSession, directory: str) -> DataFrame:
    return split_store.load_splits(spark, directory).select(*OUTPUT_COLUMNS)


def load_or_clean_corpus(raw: DataFrame, stop_words: DataFrame | None, directory: str,
                         settings: CleanSettings = CleanSettings(), *, source: str = "",
                         force: bool = False) -> tuple[DataFrame, bool]:
    """Reuse a complete earlier run with the same settings on the same rows unless
    ``force``; otherwise rebuild.  Returns (rows, rebuilt)."""
    spark = raw.sparkSession
    inputs = content_digest(raw, ("rec_id", "doc_key", "text", "lang", "label"))
    if stop_words is not None:
        inputs += " " + content_digest(stop_words, ("lang", "word"))
    if not force and split_store.is_complete(directory, run_settings(settings, source, inputs)):
        return load_corpus(spark, directory), False
    return clean_corpus(raw, stop_words, directory, settings, source=source, inputs=inputs), True
