"""Streaming request counts over a request log that arrives as files.

The queries use ``foreachBatch`` sinks that write each micro-batch's output to
a folder named after its batch id with overwrite, so a batch replayed after a
restart replaces its own output and nothing is counted twice.

How late a request is depends on all that arrived before it, not on how the
log was cut into batches.  Each batch therefore leaves for the next one the last
moment of arrival, the latest serving time up to it, and the requests of that very
moment, as the next batch may go on within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexforge.operators.requests import METRICS_PATH, WINDOW, latest_before

LOG_SCHEMA = ("req_id bigint, ts timestamp, received_at timestamp, client_id bigint, method string, "
              "path string, status int, latency_ms double")
_MOMENT = "received_at timestamp, latest timestamp, before timestamp"


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The request log as a stream of Parquet files, in arrival order."""
    return (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")
    return write


def start_request_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, *,
                         lateness: str = "4 hours", files_per_batch: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Count requests per window, those later than ``lateness`` apart.

    A request is too late when its ``ts`` lies more than ``lateness`` before the latest ``ts``
    of all rows that arrived strictly earlier.  No batch may hold rows that arrived before
    those of an earlier batch; a re-delivered line is equal in all columns, so it arrives at
    the same moment.  Written under ``out_dir``, per batch: ``windows`` (counts), ``late``
    (every request that is too late, once), and ``moment`` and ``requests`` for the next
    batch."""
    def folder(name: str, batch_id: int) -> str:
        return f"{out_dir}/{name}/batch_id={batch_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        log = batch.select("req_id", "ts", "received_at", "path").persist()
        session = batch.sparkSession
        last = session.read.schema(_MOMENT).parquet(folder("moment", batch_id - 1)) if batch_id else None
        moments = latest_before(log, last).persist()
        counted = log.where(F.col("path") != METRICS_PATH).dropDuplicates(["req_id"])
        if batch_id:
            counted = counted.join(session.read.schema("req_id bigint").parquet(folder("requests", batch_id - 1)), "req_id", "left_anti")
        is_late = F.coalesce(F.col("ts") < F.col("before") - F.expr(f"INTERVAL {lateness}"), F.lit(False))
        marked = counted.join(moments, "received_at").select("req_id", "ts", "received_at", "path", is_late.alias("late")).persist()
        marked.where("late").drop("late").write.mode("overwrite").parquet(folder("late", batch_id))
        (marked.groupBy(F.window("ts", WINDOW).alias("w"))
         .agg(F.count_if(~F.col("late")).alias("requests"), F.count_if("late").alias("late_requests"))
         .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "late_requests")
         .write.mode("overwrite").parquet(folder("windows", batch_id)))
        newest = moments.agg(F.max(F.struct("received_at", "latest", "before")).alias("m")).where("m IS NOT NULL").select("m.*")
        newest.write.mode("overwrite").parquet(folder("moment", batch_id))
        seen = log.select("req_id", "received_at")
        if batch_id:
            seen = seen.unionByName(session.read.schema("req_id bigint, received_at timestamp").parquet(folder("requests", batch_id - 1)))
        (seen.join(F.broadcast(newest.select("received_at")), "received_at", "left_semi").distinct()
         .write.mode("overwrite").parquet(folder("requests", batch_id)))
        for df in (marked, moments, log):
            df.unpersist()

    log = read_log_stream(spark, source_dir, files_per_batch)
    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_request_lateness(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests in time and too late of every window written by ``start_request_counts``."""
    return (spark.read.parquet(f"{out_dir}/windows").groupBy("window_start", "window_end")
            .agg(F.sum("requests").alias("requests"), F.sum("late_requests").alias("late_requests")))


def read_request_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests in time of every window that has any."""
    return read_request_lateness(spark, out_dir).where("requests > 0").drop("late_requests")


def read_late_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every request that arrived too late, once."""
    return spark.read.parquet(f"{out_dir}/late").drop("batch_id")


def start_request_total(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, *, files_per_batch: int = 1,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running total of counted requests and the latest counted time.

    Late rows are never dropped, so the seen-req_id state has no watermark; it
    grows with the number of distinct requests and belongs in a RocksDB state
    store on large logs."""
    log = read_log_stream(spark, source_dir, files_per_batch)
    counted = log.where(F.col("path") != METRICS_PATH).dropDuplicates(["req_id"])
    total = counted.agg(F.count(F.lit(1)).alias("total"), F.max("ts").alias("last_ts"))
    writer = (total.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out_dir)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_request_total(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last total written by ``start_request_total``."""
    rows = spark.read.parquet(out_dir)
    return rows.orderBy(F.desc("batch_id")).limit(1).select(F.col("total").cast("long").alias("total"), "last_ts")
