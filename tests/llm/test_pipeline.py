"""The whole pipeline on the given tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from lexforge.llm.staging import staged
from tests.llm.documents import frame, prose


def test_each_stage_keeps_the_columns_and_only_drops_what_it_should(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        docs = stage(spark, before, folder).cache()
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
        if n == 0:
            kept = {r.doc_id for r in docs.collect()}
            good = [i for i, q in labels.items() if q == 1]
            assert sum(i in kept for i in good) >= 0.97 * len(good)
            assert sum(i in kept for i, q in labels.items() if q == 0) <= 0.1 * (len(labels) - len(good))
        elif n in (1, 3):
            assert docs.count() == before.count()
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {r.doc_id for r in before.select("doc_id").collect()}


def test_one_row_stays_of_near_duplicates_with_repeated_or_missing_ids(spark, data_root):
    rng = random.Random(7)
    a, b, c, d = (prose(rng, 200) for _ in range(4))
    rows = [(5, a), (5, a), (3, b), (None, b), (9, b + " end"), (None, c), (None, c), (None, c), (5, d), (None, None), (None, None)]
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, rows), data_root).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(5, a), (3, b), (None, c), (5, d), (None, None), (None, None)])


def test_stages_on_an_empty_table_and_with_clashing_columns(spark, data_root):
    folder, names = f"{data_root}/sf0.001", ["_salt", "_row", "score", "_key"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.col("doc_id").cast("string") for c in names})
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.limit(0), folder).count() == 0
        if n < len(corpus_pipeline.STAGES) - 1:
            docs = staged(stage(spark, docs, folder), "stage")
            rows = docs.select("doc_id", *names).collect()
            assert rows and all(r[c] == str(r.doc_id) for r in rows for c in names)
