"""A label classifier trained on the prepared data.

Spark ML pipeline: tokens of the cleaned text (markers dropped), hashed term
frequencies, IDF weights and a multinomial logistic regression.  It is fitted on
train rows with a label only, saved beside the splits, and scored on val.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexforge.functions.text import content_tokens
from lexforge.sources import files


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("_tokens", content_tokens("text"))


def fit_classifier(train: DataFrame, *, num_features: int = 1 << 18, max_iter: int = 100,
                   reg_param: float = 0.01) -> PipelineModel:
    """Fit on rows with non-NULL text and label_id."""
    rows = _features(train.where(F.col("text").isNotNull() & F.col("label_id").isNotNull())
                     .withColumn("_label", F.col("label_id").cast("double")))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=1),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                           family="multinomial", maxIter=max_iter, regParam=reg_param),
    ])
    return pipeline.fit(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(rec_id, label_id, predicted_id) for rows with text and label_id."""
    scored = model.transform(_features(rows.where(F.col("text").isNotNull() & F.col("label_id").isNotNull())))
    return scored.select("rec_id", "label_id", F.col("_pred").cast("int").alias("predicted_id"))


def train_and_score(corpus: DataFrame, out_dir: str) -> DataFrame:
    """Fit on train, save the model and val accuracy under ``out_dir``, and
    return val predictions."""
    out_dir = files.qualified(out_dir)
    model = fit_classifier(corpus.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out_dir}/model")
    preds = predict(model, corpus.where(F.col("split") == "val"))
    acc = preds.agg(F.avg((F.col("predicted_id") == F.col("label_id")).cast("double")).alias("a"),
                    F.count(F.lit(1)).alias("n")).collect()[0]
    files.write_bytes(f"{out_dir}/val_accuracy.json",
                      json.dumps({"val_rows": acc["n"], "accuracy": acc["a"]}).encode("utf-8"))
    return preds


def score_classes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality per fitted class of (label_id, predicted_id) rows: support, rows given the
    class, rows right on both, precision, recall and F1.  A measure whose divisor is zero
    is NULL.  ``labels`` holds one (label, label_id) row per class."""
    right = F.col("label_id") == F.col("predicted_id")
    sides = F.array(F.struct(F.col("label_id").alias("id"), F.lit(1).alias("is"), F.lit(0).alias("given"), right.cast("int").alias("right")),
                    F.struct(F.col("predicted_id").alias("id"), F.lit(0).alias("is"), F.lit(1).alias("given"), F.lit(0).alias("right")))
    counts = (predictions.select(F.explode(sides).alias("s")).groupBy(F.col("s.id").alias("label_id"))
              .agg(F.sum("s.is").alias("support"), F.sum("s.given").alias("predicted"), F.sum("s.right").alias("correct")))
    return (labels.join(counts, "label_id", "left").na.fill(0, ["support", "predicted", "correct"])
            .select("label_id", "label", "support", "predicted", "correct",
                    F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "support").alias("recall"),
                    F.try_divide(2 * F.col("correct"), F.col("support") + F.col("predicted")).alias("f1")))


def evaluate_saved(test: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Quality per class of the model that ``train_and_score`` saved under ``out_dir``,
    on cleaned test rows; the predictions are written beside the model."""
    out_dir = files.qualified(out_dir)
    predict(PipelineModel.load(f"{out_dir}/model"), test).write.parquet(f"{out_dir}/test_predictions")
    return score_classes(test.sparkSession.read.parquet(f"{out_dir}/test_predictions"), labels)
