"""Saved splits, vocabulary files, tokenizer state and raw reads: round trips
through fresh folders, and refusal of incomplete folders."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lexforge.config import CleanSettings
from lexforge.jobs import corpus_jobs
from lexforge.plans import cleaning as C
from lexforge.sources import splits as S
from lexforge.sources.raw import RAW_SCHEMA, read_raw
from tests.conftest import rows_of, same_rows


def _rows(spark):
    return spark.createDataFrame(
        [(1, "k1", "train", "<start> a <end>", "x", 0), (1, "k1", "train", "<start> a <end>", "x", 0),
         (2, "k2", "val", None, None, None), (3, "k3", "test", "Raw <b>Text</b>", "Y ", None)],
        "rec_id long, doc_key string, split string, text string, label string, label_id int")


def test_save_then_load_splits(spark, tmp_path):
    df = _rows(spark)
    counts = S.save_splits(df, str(tmp_path / "out"), {"k": 1})
    assert {r.split: r.rows for r in counts.collect()} == {"train": 2, "val": 1, "test": 1}
    same_rows(S.load_splits(spark, str(tmp_path / "out")).select(*df.columns), df.collect())
    assert S.is_complete(str(tmp_path / "out"), {"k": 1})
    assert not S.is_complete(str(tmp_path / "out"), {"k": 2})


def test_empty_split_reads_back_with_schema(spark, tmp_path):
    df = _rows(spark).where(F.col("split") != "val")
    S.save_splits(df, str(tmp_path / "out"), {})
    back = S.load_splits(spark, str(tmp_path / "out"))
    assert back.where(F.col("split") == "val").count() == 0
    assert dict(back.dtypes)["label_id"] == "int"


def test_unmarked_or_partial_folder_is_refused(spark, tmp_path):
    with pytest.raises(S.IncompleteSplitsError):
        S.load_splits(spark, str(tmp_path / "missing"))
    S.save_splits(_rows(spark), str(tmp_path / "out"), {})
    marker = tmp_path / "out" / "1" / S.MARKER
    whole = marker.read_text()
    marker.write_text(whole[:-5])
    with pytest.raises(S.IncompleteSplitsError):
        S.load_splits(spark, str(tmp_path / "out"))
    marker.write_text(whole)
    assert S.load_splits(spark, str(tmp_path / "out")).count() == 4
    (tmp_path / "out" / "1" / "val").rename(tmp_path / "val")
    assert not S.is_complete(str(tmp_path / "out"))
    with pytest.raises(S.IncompleteSplitsError):
        S.load_splits(spark, str(tmp_path / "out"))


def test_versions_stay_as_they_are(spark, tmp_path):
    out, df = str(tmp_path / "out"), _rows(spark)
    S.save_splits(df, out, {"run": 1}, state={"labels": spark.range(1)})
    reader = S.load_splits(spark, out)
    S.save_splits(df.where("split = 'test'"), out, {"run": 2}, state={"labels": spark.range(2)})
    assert S.versions(out) == [1, 2]
    assert reader.count() == S.load_splits(spark, out, 1).count() == 4
    assert S.load_splits(spark, out).count() == 1
    assert [S.load_state(spark, out, "labels", n).count() for n in (1, 2, None)] == [1, 2, 2]
    # A run that stops before its marker leaves the newest whole version to readers.
    (tmp_path / "out" / "2" / S.MARKER).rename(tmp_path / "marker")
    assert S.is_complete(out, {"run": 1}) and S.load_splits(spark, out).count() == 4
    with pytest.raises(S.IncompleteSplitsError):
        S.load_splits(spark, out, 2)
    S.save_splits(df, out, {"run": 3})
    assert S.versions(out) == [1, 3]


def test_load_or_clean_reuses_then_rebuilds(spark, sf0001, tmp_path):
    raw = read_raw(spark, f"{sf0001}/raw_records.parquet").data
    stop = spark.read.parquet(f"{sf0001}/stop_words.parquet")
    target = str(tmp_path / "corpus")
    first, rebuilt = C.load_or_clean_corpus(raw, stop, target, source="a")
    assert rebuilt
    second, rebuilt = C.load_or_clean_corpus(raw, stop, target, source="a")
    assert not rebuilt
    assert rows_of(first) == rows_of(second)
    changed = raw.withColumn("text", F.when(F.col("rec_id") != raw.first().rec_id, F.col("text")))
    third, rebuilt = C.load_or_clean_corpus(changed, stop, target, source="a")
    assert rebuilt
    assert rows_of(third) == rows_of(C.clean_splits(changed, stop)[0].select(*C.OUTPUT_COLUMNS))
    _, rebuilt = C.load_or_clean_corpus(raw, stop, target, CleanSettings(frequent_k=3), source="a")
    assert rebuilt
    _, rebuilt = C.load_or_clean_corpus(raw, stop, target, CleanSettings(frequent_k=3), source="a", force=True)
    assert rebuilt
    # a folder holding unrelated files is not a saved run
    other = tmp_path / "other"
    other.mkdir()
    for name in ("a", "b", "c"):
        (other / name).write_text("x")
    _, rebuilt = C.load_or_clean_corpus(raw, stop, str(other), source="a")
    assert rebuilt


def test_read_raw_parquet_equals_table(spark, sf001):
    got = read_raw(spark, f"{sf001}/raw_records.parquet")
    table = spark.read.parquet(f"{sf001}/raw_records.parquet").select(*RAW_SCHEMA.fieldNames())
    assert rows_of(got.data) == rows_of(table)
    assert got.rejected.count() == 0


def test_read_raw_json_and_csv_set_bad_rows_aside(spark, tmp_path):
    # Records below are made up for the test; the third JSON line is deliberately mistyped.
    (tmp_path / "a.jsonl").write_text(
        '{"rec_id": 1, "doc_key": "k", "text": "hi", "tags": ["a"]}\n'
        '{"rec_id": 2, "text": ""}\n'
        '{"rec_id": "x", "text": "bad"}\n')
    got = read_raw(spark, str(tmp_path / "a.jsonl"), "json")
    assert sorted(r.rec_id for r in got.data.collect()) == [1, 2]
    assert [r.raw for r in got.rejected.collect()] == ['{"rec_id": "x", "text": "bad"}']
    (tmp_path / "c.csv").write_text('rec_id,text\n1,"a, ""b""\nc"\nq,z\n')
    got = read_raw(spark, str(tmp_path / "c.csv"), "csv",
                   schema=RAW_SCHEMA.__class__([RAW_SCHEMA["rec_id"], RAW_SCHEMA["text"]]))
    assert [tuple(r) for r in got.data.collect()] == [(1, 'a, "b"\nc')]
    assert got.rejected.count() == 1


def test_written_corpus_reads_back_equal(spark, sf0001):
    saved = corpus_jobs.clean_corpus(spark, sf0001)
    rows, _ = C.clean_splits(read_raw(spark, f"{sf0001}/raw_records.parquet").data,
                             spark.read.parquet(f"{sf0001}/stop_words.parquet"))
    assert rows_of(saved) == rows_of(rows.select(*C.OUTPUT_COLUMNS))
    assert os.path.basename(sf0001) == "sf0.001"


def test_each_version_is_the_corpus_of_its_rows(spark, sf0001):
    got = corpus_jobs.corpus_versions(spark, sf0001).cache()
    raw, stop = read_raw(spark, f"{sf0001}/raw_records.parquet").data, spark.read.parquet(f"{sf0001}/stop_words.parquet")
    for version, end in ((1, "2026-03-01"), (2, "2026-05-01"), (3, "2027-01-01")):
        rows, _ = C.clean_splits(raw.where(F.col("ingested_at") < F.to_timestamp(F.lit(end))), stop)
        assert rows_of(got.where(F.col("version") == version).drop("version")) == rows_of(rows.select(*C.OUTPUT_COLUMNS))


def test_stopped_run_is_rebuilt(spark, sf0001, tmp_path):
    raw = read_raw(spark, f"{sf0001}/raw_records.parquet").data
    stop = spark.read.parquet(f"{sf0001}/stop_words.parquet")
    target = str(tmp_path / "corpus")
    first, _ = C.load_or_clean_corpus(raw, stop, target, source="a")
    want = rows_of(first)
    marker = tmp_path / "corpus" / "1" / S.MARKER
    marker.write_text(json.dumps({"complete": False}))
    again, rebuilt = C.load_or_clean_corpus(raw, stop, target, source="a")
    assert rebuilt and rows_of(again) == want


def test_read_raw_csv_keeps_quoted_text_exactly(spark, tmp_path):
    # Made-up export: CR LF inside a quoted field, a quoted empty text and a bad id.
    (tmp_path / "e.csv").write_bytes(b'text,rec_id\r\n"a\r\nb",1\r\n"",2\r\n,3\r\nx,notanumber\r\n')
    got = read_raw(spark, str(tmp_path / "e.csv"), "csv")
    assert sorted((r.rec_id, r.text, r.lang) for r in got.data.collect()) == [(1, "a\r\nb", None), (2, "", None),
                                                                              (3, None, None)]
    assert [r.raw for r in got.rejected.collect()] == ["x,notanumber"]


def test_parquet_values_that_do_not_fit_the_declared_types_are_set_aside(spark, tmp_path):
    # Rows made up for the test: keys as text, a fraction where an integer is declared, tags as JSON.
    path = str(tmp_path / "clash")
    spark.createDataFrame([("1", 5.0, "a", '["x", "y"]'), ("two", 5.0, "b", None), ("3", 2.5, "c", None), (None, None, None, None),
                           ("5", 1.0, "", "no list")], "rec_id string, source_id double, text string, tags string").write.parquet(path)
    got = read_raw(spark, path)
    assert got.data.schema.simpleString() == RAW_SCHEMA.simpleString()
    assert sorted([tuple(r) for r in got.data.select("rec_id", "source_id", "text", "tags", "label").collect()], key=str) == [
        (1, 5, "a", ["x", "y"], None), (None, None, None, None, None)]
    assert sorted(json.loads(r.raw)["rec_id"] for r in got.rejected.collect()) == ["3", "5", "two"]


def test_parquet_folder_without_files_is_an_empty_corpus(spark, tmp_path):
    got = read_raw(spark, str(tmp_path))
    assert got.data.count() == 0 and got.data.columns == RAW_SCHEMA.fieldNames()
