"""Measures over a cleaned corpus: coverage, lengths, leakage, per-source
volume, approximate sizes and batch padding.

All are aggregations with map-side partial aggregation; none collects rows.
Rows with NULL text are left out inside the aggregates rather than by a filter
on the cleaned text: such a filter would be pushed below the cleaning
projection and make Spark evaluate the whole cleaning chain twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexforge.config import UNK_ID
from lexforge.functions.text import content_tokens, normalize_lang, split_tokens, token_rows
from lexforge.operators.vocab import Vocabulary, decode, encode


def _with_lengths(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("_len", F.size(split_tokens(F.col("text"))))


def vocabulary_coverage(cleaned: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(split, lang, tokens, unknown, unknown_share) over cleaned rows; NULL texts have no tokens."""
    ids = encode(F.array_join(content_tokens("text"), " "), vocab)
    per_row = cleaned.select(
        "split", normalize_lang("lang").alias("lang"), F.col("text").isNotNull().alias("_has"),
        F.size(content_tokens("text")).alias("_n"), ids.alias("_ids"))
    per_row = per_row.withColumn("_unk", F.size(F.filter("_ids", lambda i: i == UNK_ID)))
    agg = (per_row.groupBy("split", "lang")
           .agg(F.sum(F.when(F.col("_has"), F.col("_n")).otherwise(0)).cast("long").alias("tokens"),
                F.sum(F.when(F.col("_has"), F.col("_unk")).otherwise(0)).cast("long").alias("unknown")))
    return agg.withColumn("unknown_share",
                          F.when(F.col("tokens") > 0, F.col("unknown") / F.col("tokens")))


def sequence_length_profile(cleaned: DataFrame, limit: int = 150) -> DataFrame:
    """(split, rows, null_rows, min_len, max_len, mean_len, over_<limit>)."""
    nn = F.col("text").isNotNull()
    return _with_lengths(cleaned).groupBy("split").agg(
        F.count(F.when(nn, 1)).alias("rows"),
        F.count(F.when(~nn, 1)).alias("null_rows"),
        F.min("_len").cast("int").alias("min_len"),
        F.max("_len").cast("int").alias("max_len"),
        F.avg("_len").alias("mean_len"),
        F.count(F.when(F.col("_len") > limit, 1)).alias(f"over_{limit}"),
    )


def split_leakage(cleaned: DataFrame) -> DataFrame:
    """Cleaned texts found in more than one split, with row counts per split."""
    has = F.col("text").isNotNull()
    counts = cleaned.groupBy("text").agg(
        *[F.count(F.when(has & (F.col("split") == s), 1)).alias(f"{s}_rows") for s in ("train", "val", "test")])
    positive = sum((F.col(f"{s}_rows") > 0).cast("int") for s in ("train", "val", "test"))
    return counts.where(positive >= 2)


def source_token_counts(raw: DataFrame, cleaned: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: records, distinct doc keys and cleaned train tokens."""
    per_source = raw.groupBy("source_id").agg(F.count(F.lit(1)).alias("records"),
                                              F.countDistinct("doc_key").alias("distinct_docs"))
    train_size = F.when((F.col("split") == "train") & F.col("text").isNotNull(), F.size(content_tokens("text")))
    tokens = cleaned.groupBy("source_id").agg(F.sum(train_size).cast("long").alias("train_tokens"))
    return (sources.select("source_id", "source_name", "kind")
            .join(per_source, "source_id", "left").join(tokens, "source_id", "left")
            .select("source_id", "source_name", "kind",
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("distinct_docs", F.lit(0)).cast("long").alias("distinct_docs"),
                    F.coalesce("train_tokens", F.lit(0)).cast("long").alias("train_tokens")))


def approx_vocabulary_size(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(split, distinct_tokens estimate, exact tokens) via HyperLogLog++."""
    toks = token_rows(cleaned, content_tokens("text"), "split")
    return toks.groupBy("split").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("tokens"))


def approx_top_words(train: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """(token, n_est) for the k most frequent train tokens, one bounded pass.

    A sketch that tracks m tokens is off by at most about 3.5 / m of all tokens."""
    toks = token_rows(train, content_tokens("text"))
    top = toks.select(F.expr(f"approx_top_k(token, {k}, {tracked})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select("_t.item", "_t.count").toDF("token", "n_est").withColumn(
        "n_est", F.col("n_est").cast("double"))


def approx_length_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(split, q50, q90, q99) of cleaned sequence lengths with markers."""
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return (_with_lengths(cleaned).groupBy("split")
            .agg(q.alias("_q"), F.count(F.when(F.col("text").isNotNull(), 1)).alias("_rows"))
            .where(F.col("_rows") > 0)
            .select("split", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("q50", "q90", "q99"))]))


def batch_summary(train_sequences: DataFrame, length: int = 150) -> DataFrame:
    """Per batch: rows, non-pad ids, padding share and rows that were cut."""
    real = F.size(F.filter("ids", lambda i: i != 0))
    return train_sequences.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(real).cast("long").alias("real_ids"),
        F.count(F.when(F.col("truncated"), 1)).alias("truncated_rows"),
    ).select("batch_id", "rows", "real_ids",
             (1 - F.col("real_ids") / (F.col("rows") * length)).alias("pad_share"), "truncated_rows")


def detokenize_roundtrip_check(cleaned: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per split: rows, rows with only known tokens, and known rows whose
    decoded ids equal the cleaned text without markers."""
    ids = encode(F.col("text"), vocab)
    plain = F.array_join(content_tokens("text"), " ")
    staged = cleaned.select("split", F.col("text").isNotNull().alias("_has"), ids.alias("_ids"), plain.alias("_plain"))
    known = F.col("_has") & (F.size(F.filter("_ids", lambda i: i == UNK_ID)) == 0)
    same = decode(F.col("_ids"), vocab) == F.col("_plain")
    return (staged.groupBy("split").agg(
        F.count(F.when(F.col("_has"), 1)).alias("rows"),
        F.count(F.when(known, 1)).alias("known_rows"),
        F.count(F.when(known & same, 1)).alias("roundtrip_equal"))
        .where(F.col("rows") > 0))


def pair_length_profile(pairs: DataFrame, input_limit: int = 150, target_limit: int = 50) -> DataFrame:
    """Per split of cleaned pairs: inputs and targets over their length limits."""
    lin = F.size(split_tokens(F.col("input_clean")))
    ltg = F.size(split_tokens(F.col("target_clean")))
    return pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("input_clean").isNotNull() & (lin > input_limit), 1)).alias(f"inputs_over_{input_limit}"),
        F.count(F.when(F.col("target_clean").isNotNull() & (ltg > target_limit), 1)).alias(f"targets_over_{target_limit}"),
        F.count(F.when(F.col("target_clean").isNull(), 1)).alias("null_targets"),
        F.avg(F.when(F.col("input_clean").isNotNull(), lin)).alias("mean_input_len"),
        F.avg(F.when(F.col("target_clean").isNotNull(), ltg)).alias("mean_target_len"),
    )
