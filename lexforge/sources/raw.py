"""Reading a raw corpus with a declared schema.

Parquet, CSV, JSON lines and plain text are read with the declared schema (never
inferred).  Rows whose values cannot be read as their declared types are set
aside with their raw form instead of being returned as data.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import pandas as pd
from pyspark.sql.types import (ArrayType, BooleanType, LongType, MapType, StringType, StructField,
                               StructType, TimestampType)

from lexforge.session import ensure_importable, shared_root
from lexforge.sources.ingest import csv_records

# The declared columns of a raw corpus record.
RAW_SCHEMA = StructType([
    StructField("rec_id", LongType()), StructField("doc_key", StringType()),
    StructField("source_id", LongType()), StructField("lang", StringType()),
    StructField("text", StringType()), StructField("label", StringType()),
    StructField("tags", ArrayType(StringType())), StructField("created_at", TimestampType()),
    StructField("ingested_at", TimestampType()),
])
CORRUPT = "_corrupt_record"
NESTED = (ArrayType, MapType, StructType)


def spark_parallel(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than cores.

    A small input stored as one row group is read by one task; the regex-heavy
    cleaning that follows would then run on one core.  Large inputs already
    have more partitions than cores and are left as they are (no shuffle)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class RawRead:
    """Rows that match the schema, and the rows set aside with their raw text."""

    data: DataFrame
    rejected: DataFrame


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType = RAW_SCHEMA,
             **options) -> RawRead:
    """Read ``path`` in format ``fmt`` (parquet, csv, json or text) with ``schema``.

    Columns missing from the files read as NULL.  For CSV and JSON a row that
    breaks the schema goes to ``rejected`` with its raw text in ``raw``.  Parquet files carry
    their own types: where they differ from the declared ones, values are cast, and a row
    with a value that a cast would lose or change goes to ``rejected`` as JSON."""
    ensure_importable(spark)
    fmt = fmt.lower()
    if fmt == "parquet":
        return _read_parquet(spark, path, schema)
    if fmt == "text":
        lines = spark.read.options(**options).text(path)
        cols = [F.col("value").alias(f.name) if f.name == "text" else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        return RawRead(lines.select(*cols), spark.createDataFrame([], "raw string"))
    if fmt == "csv":
        return _read_csv(spark, path, schema)
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    reader = spark.read.schema(with_corrupt).option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", CORRUPT)
    if fmt in ("json", "jsonl"):
        frame = reader.options(**options).json(path)
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    return split_rejected(frame, schema.fieldNames())


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> RawRead:
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without any file
            raise
        stored = spark.createDataFrame([], schema)
    types = {f.name: f.dataType for f in stored.schema.fields}
    clashing = [f for f in schema.fields if types.get(f.name, f.dataType).simpleString() != f.dataType.simpleString()]
    if not clashing:
        return RawRead(spark_parallel(spark.read.schema(schema).parquet(path)), spark.createDataFrame([], "raw string"))
    values, broken = {}, F.lit(False)
    for f in clashing:
        value = F.col(f.name)
        if isinstance(f.dataType, NESTED):
            values[f.name] = F.from_json(value.cast("string"), f.dataType)
        else:
            values[f.name] = value.cast("string").try_cast(f.dataType) if isinstance(types[f.name], NESTED) else value.try_cast(f.dataType)
            if not isinstance(types[f.name], (StringType, *NESTED)):  # such as a fraction read as an integer
                broken |= value.isNotNull() & ~values[f.name].try_cast(types[f.name]).eqNullSafe(value)
        broken |= value.isNotNull() & values[f.name].isNull()
    columns = [values.get(f.name, F.col(f.name) if f.name in types else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    return split_rejected(stored.select(*columns, F.when(broken, F.to_json(F.struct("*"))).alias(CORRUPT)), schema.fieldNames())


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> RawRead:
    """CSV files with a header, split into records per file on executors (quoted
    text kept exactly), columns matched by header name, values typed with
    ``try_cast``.  A record with the wrong field count or a value that does not
    cast goes to ``rejected``."""
    names = schema.fieldNames()
    out_schema = StructType([StructField(n, StringType()) for n in names]
                            + [StructField("raw", StringType()), StructField("_fits", BooleanType())])

    def parse(batches):
        for b in batches:
            rows = []
            for content in b["content"]:
                records = csv_records(io.BytesIO(content))
                cols, _ = next(records, ([], ""))
                for fields, raw in records:
                    values = dict(zip(cols, fields))
                    rows.append([values.get(n) for n in names] + [raw, len(fields) == len(cols)])
            yield pd.DataFrame(rows, columns=names + ["raw", "_fits"])

    files = spark.read.format("binaryFile").load(path).select("content")
    texts = files.mapInPandas(parse, out_schema)
    def typed_value(f: StructField):
        # CSV holds text; array, map and struct columns are read as JSON text.
        if isinstance(f.dataType, NESTED):
            return F.from_json(F.col(f.name), f.dataType)
        return F.col(f.name).try_cast(f.dataType)

    typed = texts.select(*[typed_value(f).alias(f.name) for f in schema.fields],
                         "raw", "_fits",
                         *[F.col(f.name).alias(f"_s_{i}") for i, f in enumerate(schema.fields)])
    broken = ~F.col("_fits")
    for i, f in enumerate(schema.fields):
        broken = broken | (F.col(f"_s_{i}").isNotNull() & F.col(f.name).isNull())
    flagged = typed.withColumn(CORRUPT, F.when(broken, F.col("raw")))
    return split_rejected(flagged.select(*names, CORRUPT), names)


def split_rejected(frame: DataFrame, columns) -> RawRead:
    """Good rows and rows with a corrupt-record text, from one parse.

    The parsed frame is checkpointed to the session's shared checkpoint folder
    first: the text is parsed once for both outputs, and Spark allows queries
    on the corrupt-record column only over materialized results."""
    shared_root(frame.sparkSession)
    parsed = frame.checkpoint(eager=True)
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw"), *columns)
    return RawRead(good, bad)
