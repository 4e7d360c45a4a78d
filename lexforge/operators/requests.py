"""Counting the preparation service's requests from its log.

A request counts unless its path is exactly ``/metrics`` (the scrape
endpoint); a re-delivered log line (same ``req_id``) counts once.  Counts are
per 15-second tumbling window of the serving time, aligned to the epoch.

For the running total, window counts are grouped by UTC day: the totals of all
earlier days, one row a day, give each day's start, and a window partitioned by day
adds the counts inside the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

METRICS_PATH = "/metrics"
WINDOW = "15 seconds"


def counted_requests(log: DataFrame) -> DataFrame:
    """Log rows that the request counter counts, one per req_id."""
    return log.where(F.col("path") != METRICS_PATH).dropDuplicates(["req_id"])


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def window_counts(counted: DataFrame, window: str = WINDOW) -> DataFrame:
    """(window_start, window_end, requests) for each non-empty window."""
    return (counted.groupBy(F.window("ts", window).alias("w")).agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests"))


def with_running_total(counts: DataFrame) -> DataFrame:
    """Add running_total: counted requests in windows up to and including this one."""
    counts = counts.withColumn("_day", utc_day("window_start"))
    earlier_days = Window.partitionBy(F.lit(0)).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (counts.groupBy("_day").agg(F.sum("requests").alias("_n"))
            .select("_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_before")))
    in_day = Window.partitionBy("_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("_in_day", F.sum("requests").over(in_day)).join(days, "_day")
            .withColumn("running_total", (F.col("_before") + F.col("_in_day")).cast("long"))
            .drop("_day", "_before", "_in_day"))


def request_counts(log: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per window: counted requests and the counter's running total."""
    return with_running_total(window_counts(counted_requests(log), window))


def request_arrival_lag(log: DataFrame, late_after_seconds: float = 15.0) -> DataFrame:
    """Per UTC day: counted requests, those logged more than 15 s late, and
    the largest delay in seconds."""
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    return (counted_requests(log).withColumn("_lag", lag)
            .groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("_lag") > late_after_seconds, 1)).alias("late_requests"),
                 F.max("_lag").cast("double").alias("max_lag_seconds")))


def latest_before(log: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """For each distinct ``received_at`` of ``log``: the latest ``ts`` of all rows that arrived strictly before.

    ``earlier`` (received_at, latest, before) is one row of an earlier result, the last one, to
    carry on from.  Returns ``received_at, latest`` (among rows of that very moment) and
    ``before`` (NULL for the first).  Moments are compared within their second, seconds
    within their day and days with each other, so that no task sorts more than a second's
    moments, a day's seconds or all days."""
    moments = log.select("received_at", F.col("ts").alias("latest"))
    if earlier is not None:
        all_before = earlier.select((F.col("received_at") - F.expr("INTERVAL 1 MICROSECOND")).alias("received_at"), F.col("before").alias("latest"))
        moments = moments.unionByName(earlier.select("received_at", "latest")).unionByName(all_before)
    micros = F.unix_micros("received_at")
    moments = (moments.groupBy("received_at").agg(F.max("latest").alias("latest"))
               .withColumn("_second", F.floor(micros / 1_000_000)).withColumn("_day", F.floor(micros / 86_400_000_000)))
    seconds = moments.groupBy("_day", "_second").agg(F.max("latest").alias("latest"))
    days = seconds.groupBy("_day").agg(F.max("latest").alias("latest"))

    def before(df: DataFrame, order: str, name: str, *within: str) -> DataFrame:
        frame = Window.partitionBy(*within or [F.lit(0)]).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.max("latest").over(frame))

    return (before(moments, "received_at", "_m", "_day", "_second")
            .join(before(seconds, "_second", "_s", "_day").drop("latest"), ["_day", "_second"])
            .join(before(days, "_day", "_d").drop("latest"), "_day")
            .select("received_at", "latest", F.greatest("_m", "_s", "_d").alias("before")))
