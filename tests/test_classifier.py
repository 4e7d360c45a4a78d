"""The label classifier's evaluation on rows that training has not seen."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lexforge.jobs import service_jobs
from lexforge.plans.classifier import fit_classifier, predict, score_classes
from tests.conftest import same_rows


def test_scores_per_class(spark):
    predictions = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 0), (1, 1)], "label_id int, predicted_id int")
    labels = spark.createDataFrame([("a", 0), ("b", 1), ("never seen", 2)], "label string, label_id int")
    same_rows(score_classes(predictions, labels), [
        (0, "a", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3), (1, "b", 2, 2, 1, 0.5, 0.5, 0.5), (2, "never seen", 0, 0, 0, None, None, None)])
    assert score_classes(predictions.limit(0), labels).where("support + predicted > 0 OR f1 IS NOT NULL").count() == 0


def test_learned_labels_hold_on_the_test_split(spark, data_root):
    rows = service_jobs.evaluate_label_classifier(spark, os.path.join(data_root, "sf0.01")).collect()
    scored = sum(r.support for r in rows)
    assert scored == sum(r.predicted for r in rows) >= 100
    assert sum(r.correct for r in rows) / scored >= max(r.support for r in rows) / scored + 0.3


def test_words_that_tell_classes_apart(spark):
    rows = spark.createDataFrame([(1, "cat both", 0), (2, "dog both", 1), (3, "cat cat both", 0), (4, "dog both", 1)], "rec_id long, text string, label_id int")
    model = fit_classifier(rows)
    unseen = rows.unionByName(spark.createDataFrame([(5, "cat bird", 0)], rows.schema))
    assert all(r.label_id == r.predicted_id for r in predict(model, unseen).collect())
    # Without any such word the most common label is left.
    same = rows.withColumn("text", F.lit("both")).where("rec_id < 4")
    assert [r.predicted_id for r in predict(fit_classifier(same), same).collect()] == [0, 0, 0]
