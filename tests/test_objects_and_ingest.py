"""Object store operations and ingest of exported records, on objects built
here with awkward names, empty content and malformed lines."""

from __future__ import annotations

import hashlib
import io
import os

from lexforge.sources import ingest as I

# Object names and contents below are made up for the test.
OBJECTS = [
    ("raw", "a/b/c.jsonl", b'\xef\xbb\xbf{"rec_id": 1, "text": "x", "lang": null}\r\n\r\n{"rec_id": 2.5, "text": "y"}\n'
                           b'{"rec_id": 3, "text": 4}\n{bad\n{"rec_id": 4, "text": "z", "extra": [1]}'),
    ("raw", "dir with space/ré (1).csv", b'rec_id,doc_key,lang,text,label\r\n1,k,en,"two\r\nlines ""q""",\r\n'
                                         b'x,k,en,t,l\r\n3,k,en,"",l\r\n4,k,en,t\r\n5,,en,"a,b",""'),
    ("raw", "_tmp/skip.jsonl", b'{"rec_id": 9, "text": "hidden"}\n'),
    ("raw", ".hidden", b""),
    ("raw", "top.txt", b"plain"),
    ("cfg", "config/config.yaml.example", b"k: v\n"),
    ("raw", "folder/", b""),
    ("raw", "../escape", b"x"),
    ("raw", "dup", b"1"),
    ("raw", "dup", b"2"),
]


def _objects(spark):
    return spark.createDataFrame(OBJECTS, "bucket string, object_name string, content binary")


def test_csv_records_of_any_line_ending_and_length():
    long = "x" * 200_000
    # Made-up records; some break the quoting rules.
    given = ('\ufeffa,b\r\n"1\r","2\r"\r\n,""\n"a ""b"" ,\n",c"d\rlone,cr\r\n\n' + long + ',"' + long + '\n"\r\n"open,\nend').encode()
    assert list(I.csv_records(io.BytesIO(given))) == [
        (["a", "b"], "a,b"), (["1\r", "2\r"], '"1\r","2\r"'), ([None, ""], ',""'), (['a "b" ,\n', 'c"d'], '"a ""b"" ,\n",c"d'),
        (["lone", "cr"], "lone,cr"), ([], ""), ([long, long + "\n"], f'{long},"{long}\n"'), (["open,\nend"], '"open,\nend')]
    assert list(I.csv_records(io.BytesIO(b""))) == []


def test_json_lines_with_trailing_data_are_quarantined(spark):
    # Made-up lines: the second and third carry data after the object.
    lines = ['{"rec_id": 1, "text": "a"}', '{"rec_id": 2, "text": "b"} tail', '{"rec_id": 3, "text": "c"}{"x": 1}',
             '  {"rec_id": 4, "text": "d"}  ']
    df = spark.createDataFrame([("o", i + 1, line) for i, line in enumerate(lines)],
                               "object_name string, line_no int, line string")
    parsed = I.parse_record_lines(df)
    assert sorted(r.rec_id for r in parsed.records.collect()) == [1, 4]
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [2, 3]
