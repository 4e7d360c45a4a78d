"""Reading corpus records out of object-store exports.

JSON-lines objects are read whole, split into numbered lines and parsed in the
JVM as VARIANT values, whose types are checked exactly: an integer ``rec_id``,
a string ``text``, and strings or nothing for ``doc_key``, ``lang`` and
``label``.  Other non-empty lines go to a quarantine with their object and
line number.  CSV exports are read as streams on executors, keeping quoted
multi-line text exactly; malformed records go to a quarantine with their raw text.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge.session import shared_root
from lexforge.sources.files import filesystem
from lexforge.sources.objects import list_store

RECORD_COLUMNS = ("rec_id", "doc_key", "lang", "text", "label")
JSONL_COLUMNS = ("object_name", "line_no", *RECORD_COLUMNS)
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


@dataclass
class Ingested:
    """Good records and quarantined input."""

    records: DataFrame
    quarantine: DataFrame


def bucket_uri(root: str, bucket: str) -> str:
    """The URI Spark reports for files under ``root/bucket/``, with a slash."""
    fs, base = filesystem(root)
    if fs.type_name == "local":
        return f"file:{base.rstrip('/')}/{bucket}/"
    return f"{root.rstrip('/')}/{bucket}/"


def object_name_of(file_path: Column, prefix: str) -> Column:
    """Object name from Spark's file URI: percent-decoded, bucket prefix removed."""
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30))


def not_temporary(name: Column) -> Column:
    """False for names with a path segment starting with _ or . (temporary)."""
    return ~F.exists(F.split(name, "/", -1), lambda s: s.startswith("_") | s.startswith("."))


def _string_or_absent(v: Column, field: str) -> Column:
    t = F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))
    return t.isNull() | t.isin("STRING", "VOID")


def parse_record_lines(lines: DataFrame) -> Ingested:
    """(object_name, line_no, line) rows -> good records and quarantined lines."""
    v = F.try_parse_json(F.col("line"))
    rec_type = F.schema_of_variant(F.try_variant_get(v, "$.rec_id", "variant"))
    text_type = F.schema_of_variant(F.try_variant_get(v, "$.text", "variant"))
    # parse_json stops after the first value; wrapping the line in [ ] makes
    # trailing data after the object fail the whole line.
    single = F.json_array_length(F.concat(F.lit("["), F.col("line"), F.lit("]"))) == 1
    good = (v.isNotNull() & single & F.schema_of_variant(v).startswith("OBJECT")
            & rec_type.isin(*INTEGER_TYPES) & (text_type == "STRING")
            & _string_or_absent(v, "doc_key") & _string_or_absent(v, "lang") & _string_or_absent(v, "label"))
    staged = lines.withColumn("_v", v).withColumn("_good", F.coalesce(good, F.lit(False)))
    records = staged.where("_good").select(
        "object_name", "line_no",
        F.try_variant_get("_v", "$.rec_id", "bigint").alias("rec_id"),
        *[F.try_variant_get("_v", f"$.{c}", "string").alias(c) for c in ("doc_key", "lang", "text", "label")])
    quarantine = staged.where(~F.col("_good")).select("object_name", "line_no", "line")
    return Ingested(records, quarantine)


def object_lines(objects: DataFrame) -> DataFrame:
    """(object_name, whole text) -> (object_name, line_no, line) for non-empty lines.

    A leading byte-order mark and each line's trailing carriage return are
    dropped; line numbers count from 1 and include empty lines."""
    body = F.regexp_replace(F.col("value"), r"^\x{FEFF}", "")
    exploded = objects.select("object_name", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "_line"))
    line = F.regexp_replace("_line", "\r$", "")
    return (exploded.select("object_name", (F.col("_pos") + 1).cast("int").alias("line_no"), line.alias("line"))
            .where(F.col("line") != ""))


def read_jsonl_objects(spark: SparkSession, root: str, bucket: str = "corpus-raw") -> Ingested:
    """Records of every ``*.jsonl`` object in ``bucket``, temporary names skipped."""
    prefix = bucket_uri(root, bucket)
    whole = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
             .text(prefix, wholetext=True))
    named = whole.select(object_name_of(F.col("_metadata.file_path"), prefix).alias("object_name"), "value")
    return parse_record_lines(object_lines(named.where(not_temporary(F.col("object_name")))))


def csv_records(stream: BinaryIO) -> Iterator[tuple[list[str | None], str]]:
    """Fields and raw text of each record of a CSV file, header included, read as a stream.

    Line breaks inside quotes stay as they are.  An empty field is None, a quoted empty
    one ''.  Records end at LF, CR LF or CR; ``raw`` is the record without that."""
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline=""):
            taken.append(line)
            yield line

    csv.field_size_limit(sys.maxsize)
    for fields in csv.reader(lines(), quoting=csv.QUOTE_NOTNULL):
        raw = "".join(taken)
        taken.clear()
        yield fields, raw.removesuffix("\n").removesuffix("\r")


CSV_PARSED_SCHEMA = ("object_name string, rec_id bigint, doc_key string, lang string, text string, "
                     "label string, raw string, good boolean")
PARSED_CHARS = 16 << 20  # handed on at once, or one longer record
MAX_INTEGER_CHARS = 100  # more are malformed, however many zeros lead
_INTEGER = re.compile(r"[+-]?[0-9]+")


def _export_row(name: str, fields: list[str | None], raw: str) -> tuple:
    rec = fields[0] if len(fields) == 5 else None
    if rec and len(rec) <= MAX_INTEGER_CHARS and _INTEGER.fullmatch(rec) and -(2 ** 63) <= int(rec) < 2 ** 63:
        return name, int(rec), *fields[1:], None, True
    return name, None, None, None, None, None, raw, False


def read_csv_exports(spark: SparkSession, root: str, bucket: str = "corpus-raw") -> Ingested:
    """Records of every ``*.csv`` export in ``bucket``; malformed records are
    quarantined with their raw text.

    Each object is read as a stream by one task, with Python's csv module: Spark's reader
    can't return the raw text of a record whose number is missing, nor tell a quoted
    carriage return at the end of a line from the line's own.  The parsed rows are
    checkpointed once and split into records and quarantine."""
    listing = list_store(spark, root, bucket).where(F.col("object_name").endswith(".csv"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        columns = ["object_name", *RECORD_COLUMNS, "raw", "good"]
        for name in (name for b in batches for name in b["object_name"]):
            with fs.open_input_stream(posixpath.join(base, bucket, name)) as stream:
                rows, held = [], 0
                for fields, raw in islice(csv_records(stream), 1, None):
                    rows.append(_export_row(name, fields, raw))
                    held += len(raw)
                    if held >= PARSED_CHARS:
                        yield pd.DataFrame(rows, columns=columns).astype({"rec_id": "Int64"})
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"rec_id": "Int64"})

    shared_root(spark)
    objects = listing.select("object_name").repartition(spark.sparkContext.defaultParallelism)
    parsed = objects.mapInPandas(parse, CSV_PARSED_SCHEMA).checkpoint(eager=True)
    return Ingested(parsed.where("good").select("object_name", *RECORD_COLUMNS),
                    parsed.where(~F.col("good")).select("object_name", "raw"))
