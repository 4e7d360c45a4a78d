"""Positions, batching, labels, vocabulary and word-list operators on small
tables built here, including repeated and NULL rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexforge.operators import labels as L
from lexforge.operators.words import (keep_tagged, map_word_forms, pos_tags, remove_stop_words,
                                      remove_words)


def test_rebalancing_takes_many_classes_and_very_unequal_ones(spark):
    many = spark.range(20_000).selectExpr("id AS rec_id", "CAST(id % 1000 AS INT) AS label_id").where("rec_id >= 500")
    sizes = L.rebalance_under(many).groupBy("label_id").count().select("count").distinct().collect()
    assert [r[0] for r in sizes] == [19]
    unequal = spark.range(70_001).selectExpr("id AS rec_id", "CAST(id = 0 AS INT) AS label_id")
    sizes = L.rebalance_over(unequal).groupBy("label_id").agg(F.count("*"), F.countDistinct("rec_id", "copy_idx"))
    assert sorted(tuple(r) for r in sizes.collect()) == [(0, 70_000, 70_000), (1, 70_000, 70_000)]


def test_label_table_and_encoding(spark):
    train = spark.createDataFrame([("b",), ("a",), ("b",), (" B ",), (None,), ("",)], "label string")
    table = L.fit_label_table(train)
    assert [tuple(r) for r in table.orderBy("label_id").collect()] == [("a", 0), ("b", 1)]
    val = spark.createDataFrame([("a",), ("z",), (None,), ("A",)], "label string")
    got = [r.label_id for r in L.apply_label_table(val, table, table_rows=2).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [0, 0, None, None]


def test_one_hot(spark):
    df = spark.createDataFrame([(1,), (None,)], "label_id int")
    assert [r[0] for r in df.select(L.one_hot("label_id", 2)).collect()] == [[0, 1], [0, 0]]


def test_rebalance_under_and_over(spark):
    rows = [(i, 0) for i in range(5)] + [(10 + i, 1) for i in range(2)] + [(10, 1), (99, None)]
    df = spark.createDataFrame(rows, "rec_id long, label_id int")
    under = L.rebalance_under(df).collect()
    assert Counter(r.label_id for r in under) == {0: 3, 1: 3}
    over = L.rebalance_over(df).collect()
    assert Counter(r.label_id for r in over) == {0: 5, 1: 5}
    assert all(r.rec_id != 99 for r in over)
    # every input row appears at least once; class 1 has 3 rows for 5 slots
    assert {r.rec_id for r in over} == {0, 1, 2, 3, 4, 10, 11}


def test_stop_words_per_language(spark):
    df = spark.createDataFrame([(["the", "cat", "the", "cat"], "en"), (["the"], "xx"), (None, "en")],
                               "t array<string>, lang string")
    got = [r[0] for r in df.select(remove_stop_words(F.col("t"), F.col("lang"), {"en": ("the",)})).collect()]
    assert got == [["cat", "cat"], ["the"], None]
    assert df.select(remove_words(F.col("t"), ["cat"])).first()[0] == ["the", "the"]


def test_pos_tags_lexicon_then_suffix_then_noun(spark):
    lexicon = {"en": ({"the": "DET"}, {"ly": "ADV", "y": "ADJ"})}
    df = spark.createDataFrame([(["the", "quickly", "zork", "ly"], "en"), (["the"], "fr"), ([], "en")],
                               "t array<string>, lang string")
    got = [r[0] for r in df.select(pos_tags(F.col("t"), F.col("lang"), lexicon, spark)).collect()]
    assert got == [["DET", "ADV", "NOUN", "ADJ"], ["NOUN"], []]
    kept = df.select(keep_tagged(F.col("t"), pos_tags(F.col("t"), F.col("lang"), lexicon, spark), ["NOUN", "ADV"]))
    assert kept.first()[0] == ["quickly", "zork"]


def test_word_forms_apply_once(spark):
    forms = {"en": {"went": "go", "go": "goes"}}
    df = spark.createDataFrame([(["went", "go", "x"], "en"), (["went"], None)], "t array<string>, lang string")
    got = [r[0] for r in df.select(map_word_forms(F.col("t"), F.col("lang"), forms, spark)).collect()]
    assert got == [["go", "goes", "x"], ["went"]]


def test_large_word_lists_filter_the_same(spark, monkeypatch):
    import lexforge.operators.words as W

    df = spark.createDataFrame([(["the", "cat", "the", "dog"], "en"), (["the"], "xx"), (None, "en"), (["a"], None)],
                               "t array<string>, lang string")
    lists = {"en": ("the", "a")}
    small = [r[0] for r in df.select(W.remove_stop_words(F.col("t"), F.col("lang"), lists),
                                     W.remove_words(F.col("t"), ["cat"])).collect()]
    monkeypatch.setattr(W, "INLINE_WORD_LIMIT", 1)
    large = [r[0] for r in df.select(W.remove_stop_words(F.col("t"), F.col("lang"), lists),
                                     W.remove_words(F.col("t"), ["cat", "x"])).collect()]
    assert small == large == [["cat", "dog"], ["the"], None, ["a"]]
