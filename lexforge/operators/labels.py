"""Label encoding, one-hot arrays and class rebalancing.

Labels are fitted on train rows only.  The fitted label table is small (one row
per class) and is broadcast behind a size check.  Rebalancing ranks rows inside
each class with the partition-independent positions of ``positions.py``, so a
dominant class is spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexforge.functions.text import trim_white_space
from lexforge.operators.common import MAX_SMALL_TABLE_ROWS, collect_bounded, join_small
from lexforge.operators.positions import explode_copies, ranked_positions


def normalize_label(c: Column | str) -> Column:
    """Label trimmed and lower-cased; blank becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.lower(trim_white_space(col))
    return F.when(v != "", v)


def fit_label_table(train: DataFrame, label: str = "label", limit: int = MAX_SMALL_TABLE_ROWS) -> DataFrame:
    """(label, label_id): distinct non-NULL normalized train labels numbered
    from 0 in ascending code-point order."""
    spark = train.sparkSession
    rows = collect_bounded(
        train.select(normalize_label(label).alias("label")).where(F.col("label").isNotNull())
        .distinct(), limit, "label table")
    labels = sorted(r["label"] for r in rows)
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "label string, label_id int")


def apply_label_table(df: DataFrame, table: DataFrame, label: str = "label", *,
                      table_rows: int | None = None, out: str = "label_id") -> DataFrame:
    """Add ``label_id`` from a fitted table; unseen or NULL labels give NULL."""
    t = table.select(F.col("label").alias("_lab_key"), F.col("label_id").alias(out))
    keyed = df.withColumn("_lab_key", normalize_label(label))
    return join_small(keyed, t, "_lab_key", "left", small_rows=table_rows).drop("_lab_key")


def one_hot(label_id: Column | str, classes: int) -> Column:
    """A 0/1 int array with one slot per class; NULL label_id gives all zeros."""
    col = F.col(label_id) if isinstance(label_id, str) else label_id
    if classes <= 0:
        return F.array().cast("array<int>")
    return F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                       lambda i: F.when(col == i, 1).otherwise(0))


def _class_positions(train: DataFrame, key: str, label_id: str, seed: int) -> DataFrame:
    """Per class, a repeatable 0-based rank of every row (copies included)."""
    return ranked_positions(train, key_cols=[key], group_cols=[label_id],
                            order_salt="balance", seed=seed)


def rebalance_under(train: DataFrame, key: str = "rec_id", label_id: str = "label_id", *,
                    seed: int = 42) -> DataFrame:
    """Keep, from every class, as many rows as the smallest class has.

    Rows with NULL ``label_id`` are dropped.  Copies of a row are distinct
    candidates.  Output: (key, label_id)."""
    rows = train.where(F.col(label_id).isNotNull()).select(key, label_id)
    sizes = rows.groupBy(label_id).agg(F.count(F.lit(1)).alias("n"))
    smallest = sizes.agg(F.min("n").alias("m")).collect()[0]["m"]
    if smallest is None:
        return rows.limit(0)
    ranked = _class_positions(rows, key, label_id, seed)
    return ranked.where(F.col("position") < F.lit(smallest)).select(key, label_id)


def rebalance_over(train: DataFrame, key: str = "rec_id", label_id: str = "label_id", *,
                   seed: int = 42) -> DataFrame:
    """Repeat rows of smaller classes up to the size of the largest class.

    With M the largest class size and n a class's size, every row appears
    floor(M / n) times and the M mod n first-ranked rows once more; copy_idx
    numbers a row's copies from 0.  Output: (key, label_id, copy_idx)."""
    rows = train.where(F.col(label_id).isNotNull()).select(key, label_id)
    sizes = rows.groupBy(label_id).agg(F.count(F.lit(1)).alias("n"))
    size_rows = collect_bounded(sizes, MAX_SMALL_TABLE_ROWS, "class sizes")
    if not size_rows:
        return rows.withColumn("copy_idx", F.lit(0)).limit(0)
    largest = max(r["n"] for r in size_rows)
    spark: SparkSession = train.sparkSession
    size_df = spark.createDataFrame([(r[label_id], r["n"]) for r in size_rows],
                                    f"{label_id} int, _n long")
    ranked = _class_positions(rows, key, label_id, seed)
    ranked = ranked.join(F.broadcast(size_df), label_id)
    reps = (F.floor(F.lit(largest) / F.col("_n")).cast("long")
            + F.when(F.col("position") < F.lit(largest) % F.col("_n"), 1).otherwise(0))
    out = explode_copies(ranked.withColumn("_reps", reps), "_reps", "copy_idx")
    return out.select(key, label_id, F.col("copy_idx").cast("int").alias("copy_idx"))


def split_label_counts(df: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """Rows per split and normalized label (NULL is its own group), with each
    label's share of its split."""
    counts = (df.select(split, normalize_label(label).alias("label"))
              .groupBy(split, "label").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy(split))
    return counts.withColumn("share", F.col("rows") / total)
