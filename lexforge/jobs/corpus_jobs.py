"""Jobs over the split and cleaned corpus: cleaning, labels, vocabulary,
sequences, saved state and corpus measures.

Each job takes a Spark session and the folder holding the input tables.  Jobs
that save data write under a fresh folder in the session's shared checkpoint
folder and return what they saved, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexforge.config import CleanSettings, TokenizerSettings
from lexforge.functions import text as T
from lexforge.operators import labels as L
from lexforge.operators import profiles as P
from lexforge.operators.positions import batch_columns, shuffle_rows as shuffled
from lexforge.operators.sketches import top_k_per_group
from lexforge.operators.split import split_of
from lexforge.operators.words import CONTENT_TAGS, remove_words
from lexforge.operators.vocab import decode, encode, fit_vocabulary as fit_vocab, pad, truncated
from lexforge.plans import cleaning as C
from lexforge.plans import tokenizing as TK
from lexforge.session import fresh_dir, stable_dir, table
from lexforge.sources import splits as split_store
from lexforge.sources import vocab_files as VF
from lexforge.functions.hashing import unit_hash_sql
from lexforge.jobs.text_jobs import raw_records
from lexforge.operators.split import split_of_sql


# Reference SQL (DuckDB, tables as views under their names) for the jobs below
# whose result plain SQL can state exactly.
_TRIM_WS = r"regexp_replace({0}, '^[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+$', '', 'g')"
_LABELLED_CTE = f"""
labelled AS (
    SELECT rec_id, {split_of_sql('text')} AS split,
           nullif(lower({_TRIM_WS.format('label')}), '') AS label
    FROM raw_records),
classes AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
    FROM (SELECT DISTINCT label FROM labelled WHERE split = 'train' AND label IS NOT NULL)),
encoded AS (
    SELECT l.rec_id, l.split, l.label, c.label_id FROM labelled l LEFT JOIN classes c USING (label))"""

LABEL_IDS_SQL = f"""
WITH {_LABELLED_CTE}
SELECT rec_id, split, label, label_id FROM encoded
"""

ONE_HOT_LABELS_SQL = f"""
WITH {_LABELLED_CTE}
SELECT rec_id, split, label_id,
       list_transform(range((SELECT count(*) FROM classes)),
                      lambda i: CASE WHEN label_id = i THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM encoded
"""

SPLIT_LABEL_SHARES_SQL = f"""
WITH {_LABELLED_CTE}
SELECT split, label, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM labelled GROUP BY split, label
"""

_RANKED_TRAIN_CTE = f"""
ranked AS (
    SELECT rec_id, label_id,
           row_number() OVER (PARTITION BY label_id
                              ORDER BY {unit_hash_sql('balance', 'rec_id')}, rec_id) - 1 AS pos
    FROM encoded WHERE split = 'train' AND label_id IS NOT NULL),
sizes AS (SELECT label_id, count(*) AS n FROM ranked GROUP BY label_id)"""

UNDERSAMPLED_CLASSES_SQL = f"""
WITH {_LABELLED_CTE}, {_RANKED_TRAIN_CTE}
SELECT rec_id, label_id FROM ranked WHERE pos < (SELECT min(n) FROM sizes)
"""

OVERSAMPLED_CLASSES_SQL = f"""
WITH {_LABELLED_CTE}, {_RANKED_TRAIN_CTE},
reps AS (
    SELECT r.rec_id, r.label_id,
           (SELECT max(n) FROM sizes) // s.n
           + CASE WHEN r.pos < (SELECT max(n) FROM sizes) % s.n THEN 1 ELSE 0 END AS k
    FROM ranked r JOIN sizes s USING (label_id))
SELECT rec_id, label_id, unnest(range(k))::INTEGER AS copy_idx FROM reps
"""

SHUFFLED_POSITIONS_SQL = f"""
SELECT rec_id, row_number() OVER (ORDER BY {unit_hash_sql('shuffle', 'rec_id')}, rec_id) - 1 AS position
FROM raw_records
"""

SHUFFLED_BATCHES_SQL = f"""
SELECT rec_id, position, position // 32 AS batch_id, (position % 32)::INTEGER AS batch_pos
FROM ({SHUFFLED_POSITIONS_SQL})
"""


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stop_words")


def cleaned(spark: SparkSession, data_dir: str, *, clean_test: bool = False,
            settings: CleanSettings = CleanSettings()) -> tuple[DataFrame, C.CleanState]:
    """Raw records split and cleaned with state fitted on train."""
    return C.clean_splits(raw_records(spark, data_dir), _stop_words(spark, data_dir), settings,
                          clean_test=clean_test)


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = cleaned(spark, data_dir)
    return rows.where(F.col("split") == "train")


# -------------------------------------------------------------- cleaning
def clean_split_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows cleaned with every default step; the fitted frequent-word
    list is saved for later splits."""
    rows, state = cleaned(spark, data_dir)
    out_dir = fresh_dir(spark, "clean_split_train")
    state.tables(spark)["frequent_words"].write.parquet(f"{out_dir}/frequent_words")
    return rows.where(F.col("split") == "train").select("rec_id", "text")


def clean_split_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Val rows cleaned with the frequent words fitted on train."""
    rows, _ = cleaned(spark, data_dir)
    return rows.where(F.col("split") == "val").select("rec_id", "text")


def remove_frequent_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent train tokens removed from every split's tokens."""
    settings = CleanSettings(frequent_k=k)
    base = C.CleanState(settings=settings, stop_words=C.stop_word_lists(_stop_words(spark, data_dir)))
    rows = C.with_tokens(C.with_split(raw_records(spark, data_dir).select("rec_id", "text", "lang"), settings), base, clean_test=True)
    state = C.fit_clean_state(rows.where(F.col("split") == "train"), base, label=None)
    return rows.select("rec_id", "split", T.join_tokens(remove_words(F.col(C.TOKENS), state.frequent_words)).alias("text"))


def top_train_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most common train tokens after character-level cleaning only."""
    raw = raw_records(spark, data_dir)
    train = raw.where(split_of(F.col("text")) == "train")
    counts = (T.token_rows(train, T.split_tokens(T.base_clean(F.col("text"))))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc("token")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("token"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "n")


def frequent_words_by_lang(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per language, the k most frequent train tokens after stop words."""
    settings = CleanSettings()
    raw = C.with_split(raw_records(spark, data_dir), settings)
    base = C.CleanState(settings=settings, stop_words=C.stop_word_lists(_stop_words(spark, data_dir)))
    staged = raw.where(F.col("split") == "train").withColumn("_lang", T.normalize_lang("lang"))
    toks = T.token_rows(staged.withColumn("lang", F.col("_lang")),
                        C.tokens_before_frequent(F.col("text"), F.col("_lang"), base), "lang")
    counts = toks.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["lang"], [F.desc("n"), F.asc("token")], k, tie_key="token")
    return top.select("lang", F.col("rank").cast("int").alias("rank"), "token", "n")


# ---------------------------------------------------------------- labels
def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    raw = raw_records(spark, data_dir).withColumn("split", split_of(F.col("text")))
    table_df = L.fit_label_table(raw.where(F.col("split") == "train"))
    n = table_df.count()
    out = L.apply_label_table(raw, table_df, "label", table_rows=n)
    return out, table_df, n


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train labels numbered in code-point order; the label table is saved."""
    rows, table_df, _ = _labelled(spark, data_dir)
    table_df.coalesce(1).write.parquet(f"{fresh_dir(spark, 'label_encode')}/labels")
    return rows.select("rec_id", "split", L.normalize_label("label").alias("label"), "label_id")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, n = _labelled(spark, data_dir)
    return rows.select("rec_id", "split", "label_id", L.one_hot("label_id", n).alias("one_hot"))


def rebalance_under(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = _labelled(spark, data_dir)
    return L.rebalance_under(rows.where(F.col("split") == "train"))


def rebalance_over(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = _labelled(spark, data_dir)
    return L.rebalance_over(rows.where(F.col("split") == "train"))


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_records(spark, data_dir).withColumn("split", split_of(F.col("text")))
    return L.split_label_counts(raw)


# ------------------------------------------------------------ vocabulary
def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_vocab(_train_rows(spark, data_dir), "text").to_df(spark)


def _train_val_and_vocab(spark: SparkSession, data_dir: str):
    rows, _ = cleaned(spark, data_dir)
    vocab = fit_vocab(rows.where(F.col("split") == "train"), "text")
    return rows.where(F.col("split").isin("train", "val")), vocab


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, vocab = _train_val_and_vocab(spark, data_dir)
    return rows.select("rec_id", encode(F.col("text"), vocab, spark).alias("ids"))


def detokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, vocab = _train_val_and_vocab(spark, data_dir)
    ids = rows.select("rec_id", encode(F.col("text"), vocab, spark).alias("ids"))
    return ids.select("rec_id", decode("ids", vocab).alias("text"))


def pad_sequences(spark: SparkSession, data_dir: str, length: int = 150, keep_end: bool = True) -> DataFrame:
    rows, vocab = _train_val_and_vocab(spark, data_dir)
    ids = rows.select("rec_id", encode(F.col("text"), vocab, spark).alias("ids"))
    return ids.select("rec_id", pad("ids", length, keep_end).alias("ids"), truncated("ids", length).alias("truncated"))


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return shuffled(raw_records(spark, data_dir).select("rec_id"), "rec_id", seed=seed)


def batch_rows(spark: SparkSession, data_dir: str, size: int = 32, drop_last: bool = False) -> DataFrame:
    return batch_columns(shuffle_rows(spark, data_dir), size, drop_last=drop_last)


# ------------------------------------------------------- saved corpus state
def _corpus_dir(spark: SparkSession, data_dir: str) -> str:
    return stable_dir(spark, "corpus", data_dir.rstrip("/"))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning job, saved to a fresh folder and read back."""
    return C.clean_corpus(raw_records(spark, data_dir), _stop_words(spark, data_dir),
                          fresh_dir(spark, "clean_corpus"), source=data_dir.rstrip("/"))


def clean_corpus_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with content words only, word forms mapped and accents folded."""
    settings = CleanSettings(keep_tags=CONTENT_TAGS, map_word_forms=True, fold_accents=True)
    return C.clean_corpus(raw_records(spark, data_dir), _stop_words(spark, data_dir), fresh_dir(spark, "clean_corpus"),
                          settings, source=data_dir.rstrip("/"), word_tags=table(spark, data_dir, "word_tags"),
                          word_forms=table(spark, data_dir, "word_forms"))


VERSION_ENDS = ("2026-03-01", "2026-05-01", None)


def corpus_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as it stood on two dates and stands now, each saved as a version and read back."""
    directory = fresh_dir(spark, "corpus_versions")
    for end in VERSION_ENDS:
        raw = raw_records(spark, data_dir)
        C.clean_corpus(raw if end is None else raw.where(F.col("ingested_at") < F.lit(f"{end} 00:00:00 UTC").cast("timestamp")),
                       _stop_words(spark, data_dir), directory, source=data_dir.rstrip("/"))
    first, *rest = (split_store.load_splits(spark, directory, n).select(F.lit(n).alias("version"), *C.OUTPUT_COLUMNS)
                    for n in split_store.versions(directory))
    for more in rest:
        first = first.unionByName(more)
    return first


def load_or_clean_corpus(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Reuse the saved corpus for this input and settings, or rebuild it."""
    rows, _ = C.load_or_clean_corpus(raw_records(spark, data_dir), _stop_words(spark, data_dir),
                                     _corpus_dir(spark, data_dir), source=data_dir.rstrip("/"), force=force)
    return rows


def save_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the cleaned splits to a fresh folder; rows written per split."""
    rows, state = cleaned(spark, data_dir)
    return split_store.save_splits(rows.select(*C.OUTPUT_COLUMNS), fresh_dir(spark, "save_splits"),
                                   C.run_settings(CleanSettings(), data_dir.rstrip("/")),
                                   state=state.tables(spark))


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.load_corpus(spark, ensure_corpus(spark, data_dir))


def ensure_corpus(spark: SparkSession, data_dir: str) -> str:
    directory = _corpus_dir(spark, data_dir)
    C.load_or_clean_corpus(raw_records(spark, data_dir), _stop_words(spark, data_dir), directory,
                           source=data_dir.rstrip("/"))
    return directory


def _corpus_vocab(spark: SparkSession, data_dir: str):
    corpus = C.load_corpus(spark, ensure_corpus(spark, data_dir))
    return corpus, fit_vocab(corpus.where(F.col("split") == "train"), "text")


def save_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocab = _corpus_vocab(spark, data_dir)
    path = f"{fresh_dir(spark, 'vocabulary')}/vocab.txt"
    VF.save_vocabulary(vocab, path)
    return VF.load_vocabulary(spark, path)


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_vocabulary(spark, data_dir)


def save_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocab = _corpus_vocab(spark, data_dir)
    directory = fresh_dir(spark, "tokenizer")
    VF.save_tokenizer(spark, vocab, TokenizerSettings(), directory)
    restored, _ = VF.load_tokenizer(spark, directory)
    return restored.to_df(spark)


def load_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus, vocab = _corpus_vocab(spark, data_dir)
    directory = fresh_dir(spark, "tokenizer")
    VF.save_tokenizer(spark, vocab, TokenizerSettings(), directory)
    restored, settings = VF.load_tokenizer(spark, directory)
    val = corpus.where((F.col("split") == "val") & F.col("text").isNotNull())
    return val.select("rec_id", pad(encode(F.col("text"), restored, spark), settings.input_length,
                                    settings.keep_end).alias("ids"))


def _tokenized_dir(spark: SparkSession, data_dir: str) -> str:
    corpus = C.load_corpus(spark, ensure_corpus(spark, data_dir))
    out = fresh_dir(spark, "tokenize_corpus")
    TK.tokenize_corpus(corpus, out)
    return out


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.read_sequences(spark, _tokenized_dir(spark, data_dir)).select(*TK.CORPUS_COLUMNS)


def build_classifier_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced, shuffled and batched id sequences with one-hot labels, to train a classifier on."""
    rows, state = cleaned(spark, data_dir)
    return TK.classifier_dataset(rows, state.label_df(spark), len(state.labels), fresh_dir(spark, "build_classifier_dataset"))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = TK.read_sequences(spark, _tokenized_dir(spark, data_dir))
    return P.batch_summary(seqs.where(F.col("split") == "train"))


# --------------------------------------------------------------- measures
def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = cleaned(spark, data_dir, clean_test=True)
    vocab = fit_vocab(rows.where(F.col("split") == "train"), "text")
    return P.vocabulary_coverage(rows, vocab)


def sequence_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = cleaned(spark, data_dir, clean_test=True)
    return P.sequence_length_profile(rows)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = cleaned(spark, data_dir, clean_test=True)
    return P.split_leakage(rows)


def source_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_records(spark, data_dir)
    rows, _ = cleaned(spark, data_dir)
    return P.source_token_counts(raw, rows, table(spark, data_dir, "corpus_sources"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = cleaned(spark, data_dir, clean_test=True)
    return P.approx_vocabulary_size(rows)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_top_words(_train_rows(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = cleaned(spark, data_dir, clean_test=True)
    return P.approx_length_quantiles(rows)


def detokenize_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, vocab = _train_val_and_vocab(spark, data_dir)
    return P.detokenize_roundtrip_check(rows, vocab)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "text_pairs")


def tokenize_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.tokenize_text_pairs(_pairs(spark, data_dir), _stop_words(spark, data_dir),
                                  fresh_dir(spark, "tokenize_text_pairs"))


def pair_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_length_profile(TK.clean_pairs(_pairs(spark, data_dir), _stop_words(spark, data_dir)).rows)
