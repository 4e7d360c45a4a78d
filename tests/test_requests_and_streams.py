"""Request counts against a pandas brute force, and the streaming forms
against the batch forms, including a stop and restart."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexforge.jobs import service_jobs
from lexforge.operators.requests import request_counts
from lexforge.streaming import requests as SQ
from tests.conftest import rows_of, same_rows


def _log_pandas(folder: str) -> pd.DataFrame:
    log = pd.read_parquet(f"{folder}/api_requests.parquet")
    counted = log[log["path"] != "/metrics"].drop_duplicates("req_id")
    return counted.assign(ts=pd.to_datetime(counted["ts"], utc=True).dt.tz_localize(None))


def test_request_counts_brute_force(spark, sf001):
    counted = _log_pandas(sf001)
    w = counted["ts"].dt.floor("15s")
    per = counted.groupby(w).size().sort_index()
    want = [(start.to_pydatetime(), (start + pd.Timedelta(seconds=15)).to_pydatetime(), int(n), int(total))
            for (start, n), total in zip(per.items(), per.cumsum())]
    same_rows(service_jobs.request_counts(spark, sf001), want)


def test_running_total_spans_days_in_order(spark):
    rows = [(1, "2026-01-01 23:59:59", "/"), (2, "2026-01-02 00:00:01", "/"), (2, "2026-01-02 00:00:01", "/"),
            (3, "2026-01-02 00:00:20", "/metrics"), (4, "2026-01-02 00:00:29", "/METRICS")]
    df = (spark.createDataFrame(rows, "req_id long, ts string, path string")
          .withColumn("ts", F.to_timestamp("ts")))
    got = [(r.requests, r.running_total) for r in request_counts(df).orderBy("window_start").collect()]
    assert got == [(1, 1), (1, 2), (1, 3)]


def _land(spark, folder, target, parts):
    log = spark.read.parquet(f"{folder}/api_requests.parquet").withColumn("_o", F.unix_micros("received_at"))
    bounds = log.approxQuantile("_o", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    chunks = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("_o") >= lo
        if hi is not None:
            cond &= F.col("_o") < hi
        chunks.append(log.where(cond).drop("_o"))
    return chunks


def test_streaming_counts_equal_batch_after_restart(spark, sf001, tmp_path):
    chunks = _land(spark, sf001, tmp_path, 4)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    tot_out, tot_ckpt = str(tmp_path / "tot"), str(tmp_path / "tot_ckpt")
    for half in (chunks[:2], chunks[2:]):
        for c in half:
            c.coalesce(1).write.mode("append").parquet(src)
        SQ.start_request_counts(spark, src, out, ckpt).awaitTermination()
        SQ.start_request_total(spark, src, tot_out, tot_ckpt).awaitTermination()
    assert SQ.read_late_requests(spark, out).count() == 0
    batch = service_jobs.request_counts(spark, sf001).select("window_start", "window_end", "requests")
    assert rows_of(SQ.read_request_counts(spark, out)) == rows_of(batch)
    total = SQ.read_request_total(spark, tot_out).first()
    counted = _log_pandas(sf001)
    assert total.total == len(counted)
    assert total.last_ts == counted["ts"].max().to_pydatetime()


def test_streamed_cleaning_equals_batch_after_restart(spark, sf0001, tmp_path):
    from lexforge.plans.cleaning import clean_corpus
    from lexforge.sources.raw import read_raw
    from lexforge.streaming import records as SR

    raw = read_raw(spark, f"{sf0001}/raw_records.parquet").data
    stop = spark.read.parquet(f"{sf0001}/stop_words.parquet")
    state_dir = str(tmp_path / "state")
    batch = clean_corpus(raw, stop, state_dir)
    ordered = raw.withColumn("_o", F.unix_micros("ingested_at"))
    cut = ordered.approxQuantile("_o", [0.5], 0.0)[0]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (ordered.where(F.col("_o") < cut), ordered.where(F.col("_o") >= cut)):
        part.drop("_o").coalesce(1).write.mode("append").parquet(src)
        SR.start_clean_records(spark, src, state_dir, out, ckpt).awaitTermination()
    # a third start with nothing new must not repeat rows
    SR.start_clean_records(spark, src, state_dir, out, ckpt).awaitTermination()
    assert rows_of(SR.read_clean_records(spark, out)) == rows_of(batch)


LOG = "req_id long, ts timestamp, received_at timestamp, client_id long, method string, path string, status int, latency_ms double"


def _late_ids(log: list[tuple], hours: int) -> tuple[set, set]:
    """Ids of counted requests in time and too late, each row compared with all others."""
    in_time, late = set(), set()
    for i, ts, received, path in log:
        before = [t for _, t, r, _ in log if r < received]
        if path != "/metrics":
            (late if before and ts < max(before) - timedelta(hours=hours) else in_time).add(i)
    return in_time, late


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lateness_does_not_depend_on_batches(spark, tmp_path, seed):
    # Made-up log lines that arrive in bursts of equal moments, some hours or days late, some delivered twice.
    rng, start = random.Random(seed), datetime(2026, 1, 1, 22)
    log, moment = [], start
    for i in range(120):
        if rng.random() < 0.4:
            moment += timedelta(microseconds=rng.choice([1, 900_000, 40_000_000, 7 * 3_600_000_000]))
        late = rng.choice([timedelta(0), timedelta(seconds=5), timedelta(hours=4), timedelta(hours=5), timedelta(days=2)])
        log += [(i, moment - late, moment, rng.choice(["/", "/x", "/metrics"]))] * rng.choice([1, 1, 2])
    in_time, late = _late_ids(log, 4)
    assert in_time and late

    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    cuts = sorted(rng.sample(range(1, len(log)), 4))
    for low, high in zip([0, *cuts], [*cuts, len(log)]):
        rows = [(i, ts, received, None, "GET", path, 200, 1.0) for i, ts, received, path in log[low:high]]
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(src)
        SQ.start_request_counts(spark, src, out, ckpt).awaitTermination()
    assert sorted(r.req_id for r in SQ.read_late_requests(spark, out).collect()) == sorted(late)
    want = Counter()
    for i, ts, _, path in set(log):
        if path != "/metrics":
            want[ts.replace(second=ts.second // 15 * 15, microsecond=0), i in late] += 1
    got = {(r.window_start, is_late): n for r in SQ.read_request_lateness(spark, out).collect()
           for is_late, n in ((False, r.requests), (True, r.late_requests)) if n}
    assert got == dict(want)
    assert SQ.read_request_counts(spark, out).agg({"requests": "sum"}).first()[0] == len(in_time)
