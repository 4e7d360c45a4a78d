"""Streaming ingest of raw records and of JSON-lines objects.

Both use Spark's file sink, whose commit log in the output folder together with
the checkpoint gives exactly-once output: a restarted query neither repeats nor
loses rows.  Readers of the output go through the sink's commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexforge.config import CleanSettings
from lexforge.plans.cleaning import OUTPUT_COLUMNS, CleanState, apply_clean_state, with_split
from lexforge.sources.ingest import bucket_uri, not_temporary, object_lines, object_name_of, parse_record_lines
from lexforge.sources.raw import RAW_SCHEMA


def start_clean_records(spark: SparkSession, source_dir: str, state_dir: str, out_dir: str, checkpoint: str, *,
                        settings: CleanSettings = CleanSettings(), files_per_batch: int = 1,
                        trigger: dict | None = None) -> StreamingQuery:
    """Split and clean arriving raw records with a saved cleaning state and
    append them to one folder per split under ``out_dir``."""
    state = CleanState.load(spark, state_dir, settings)
    raw = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    rows = apply_clean_state(with_split(raw, settings), state).select(*OUTPUT_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("split")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_clean_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by ``start_clean_records``."""
    return spark.read.parquet(out_dir).select(*OUTPUT_COLUMNS)


BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BATCH_BYTES = 1 << 30


def start_object_records(spark: SparkSession, root: str, out_dir: str, checkpoint: str, *,
                         bucket: str = "corpus-raw", bytes_per_batch: int = BATCH_BYTES,
                         trigger: dict | None = None) -> StreamingQuery:
    """Parse JSON-lines objects as they land in ``bucket``: good records to
    ``out_dir/records``, other lines to ``out_dir/quarantine``.

    A batch takes objects by size, not by number: most are small, and every batch
    costs about a second whatever it holds."""
    prefix = bucket_uri(root, bucket)
    landed = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
              .option("maxBytesPerTrigger", bytes_per_batch).load(prefix))
    named = landed.select(object_name_of(F.col("_metadata.file_path"), prefix).alias("object_name"), "value")
    named = named.where(not_temporary(F.col("object_name")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both outputs come from one reading of the objects
        parsed = parse_record_lines(object_lines(batch))
        parsed.records.write.mode("overwrite").parquet(f"{out_dir}/records/batch_id={batch_id}")
        parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    writer = named.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_object_records(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) written by ``start_object_records``."""
    cols = ("object_name", "line_no", "rec_id", "doc_key", "lang", "text", "label")
    return (spark.read.parquet(f"{out_dir}/records").select(*cols),
            spark.read.parquet(f"{out_dir}/quarantine").select("object_name", "line_no", "line"))
