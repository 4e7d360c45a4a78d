"""Jobs over the raw corpus: each text step on its own, splits, and the
subsequence filters.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge.functions import text as T
from lexforge.operators.probes import probe_match_counts as count_probe_matches
from lexforge.operators.split import split_of, split_of_sql
from lexforge.operators.words import (CONTENT_TAGS, keep_tagged, map_word_forms as lemmatize,
                                      pos_tags, remove_stop_words as drop_stop_words, tag_lexicon,
                                      word_form_table)
from lexforge.plans.cleaning import stop_word_lists
from lexforge.session import fresh_dir, table
from lexforge.sources.raw import read_raw as read_raw_table


# Reference SQL (DuckDB, tables as views under their names) for the jobs below
# whose result plain SQL can state exactly.
_WS_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

RECORD_SPLITS_SQL = f"""
SELECT rec_id, doc_key, {split_of_sql('text')} AS split
FROM raw_records
"""

PAIR_SPLITS_SQL = f"""
SELECT pair_id, group_id, {split_of_sql('group_id')} AS split
FROM text_pairs
"""

COLLAPSED_WHITESPACE_SQL = f"""
SELECT rec_id, trim(regexp_replace(text, '{_WS_CLASS}+', ' ', 'g'), ' ') AS text
FROM raw_records
"""

PUNCTUATION_AS_SPACES_SQL = r"""
SELECT rec_id, regexp_replace(text, '[\p{P}\p{S}]', ' ', 'g') AS text
FROM raw_records
"""

DIGIT_RUNS_AS_SPACES_SQL = r"""
SELECT rec_id, regexp_replace(text, '\p{Nd}+', ' ', 'g') AS text
FROM raw_records
"""

MARKED_TEXT_SQL = f"""
SELECT rec_id,
       CASE WHEN text IS NULL THEN NULL ELSE array_to_string(
           ['<start>'] || list_filter(
               string_split(trim(regexp_replace(text, '{_WS_CLASS}+', ' ', 'g'), ' '), ' '),
               lambda t: t <> '' AND t NOT IN ('<pad>', '<unk>', '<start>', '<end>'))
           || ['<end>'], ' ') END AS text
FROM raw_records
"""


def like_subsequence_sql(pattern_sql: str) -> str:
    """A DuckDB LIKE pattern matching ``pattern_sql`` as a subsequence."""
    escaped = (f"list_transform(string_split({pattern_sql}, ''), "
               f"lambda c: CASE WHEN c IN ('%', '_', '\\') THEN '\\' || c ELSE c END)")
    return f"('%' || array_to_string({escaped}, '%') || '%')"


SUBSEQUENCE_AXC_SQL = f"""
SELECT rec_id, doc_key
FROM raw_records
WHERE text LIKE {like_subsequence_sql("'axc'")} ESCAPE '\\'
"""

PROBE_MATCH_COUNTS_SQL = f"""
SELECT p.probe_id, p.pattern, count(DISTINCT r.rec_id) AS matched_records
FROM probe_patterns p
LEFT JOIN raw_records r
  ON r.text IS NOT NULL AND r.text LIKE {like_subsequence_sql('p.pattern')} ESCAPE '\\'
GROUP BY p.probe_id, p.pattern
"""


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw corpus read with its declared schema."""
    return read_raw_table(spark, f"{data_dir.rstrip('/')}/raw_records.parquet").data


def _text_step(spark: SparkSession, data_dir: str, step) -> DataFrame:
    return raw_records(spark, data_dir).select("rec_id", step(F.col("text")).alias("text"))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with the declared columns and types, values unchanged.

    Rows that break the schema are written to a folder ``read_raw-rejected-...`` under the
    shared root."""
    found = read_raw_table(spark, f"{data_dir.rstrip('/')}/raw_records.parquet")
    found.rejected.write.parquet(fresh_dir(spark, "read_raw-rejected"))
    return found.data


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, T.lowercase)


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, T.fold_accents)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, T.collapse_whitespace)


def remove_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, T.remove_punctuation)


def handle_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, T.handle_numbers)


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, T.strip_html)


def add_special_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, T.add_special_tokens)


def _base_tokens():
    return T.split_tokens(T.base_clean(F.col("text")))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens without the stop words of the row's language."""
    lists = stop_word_lists(table(spark, data_dir, "stop_words"))
    toks = drop_stop_words(_base_tokens(), T.normalize_lang("lang"), lists)
    return raw_records(spark, data_dir).select("rec_id", T.join_tokens(toks).alias("text"))


def map_word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens replaced by their lemma or standard spelling."""
    forms = word_form_table(table(spark, data_dir, "word_forms"))
    toks = lemmatize(_base_tokens(), T.normalize_lang("lang"), forms, spark)
    return raw_records(spark, data_dir).select("rec_id", T.join_tokens(toks).alias("text"))


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens with one part-of-speech tag each."""
    lexicon = tag_lexicon(table(spark, data_dir, "word_tags"))
    staged = raw_records(spark, data_dir).select("rec_id", "lang", _base_tokens().alias("tokens"))
    return staged.select("rec_id", "tokens", pos_tags(F.col("tokens"), T.normalize_lang("lang"), lexicon, spark).alias("tags"))


def keep_tags(spark: SparkSession, data_dir: str, keep=CONTENT_TAGS) -> DataFrame:
    """Only the tokens whose tag is a content-word tag, as text."""
    tagged = pos_tag(spark, data_dir)
    kept = keep_tagged(F.col("tokens"), F.col("tags"), keep)
    return tagged.select("rec_id", T.join_tokens(kept).alias("text"))


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / val / test by the hash of the raw text."""
    return raw_records(spark, data_dir).select("rec_id", "doc_key", split_of(F.col("text")).alias("split"))


def split_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / val / test of text pairs by the hash of their group."""
    return table(spark, data_dir, "text_pairs").select("pair_id", "group_id", split_of(F.col("group_id")).alias("split"))


def subsequence_filter(spark: SparkSession, data_dir: str, pattern: str = "axc") -> DataFrame:
    """Records whose text holds ``pattern`` as a subsequence."""
    return raw_records(spark, data_dir).where(T.is_subsequence("text", pattern)).select("rec_id", "doc_key")


def probe_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matching records per probe pattern."""
    return count_probe_matches(raw_records(spark, data_dir), table(spark, data_dir, "probe_patterns"))
