"""Jobs over the request log, the object store and the classifier.

Each job takes a Spark session and the folder holding the input tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexforge.config import CleanSettings
from lexforge.operators import requests as R
from lexforge.plans import classifier as M
from lexforge.plans import cleaning as C
from lexforge.session import fresh_dir, table
from lexforge.sources import objects as O
from lexforge.jobs.corpus_jobs import ensure_corpus
from lexforge.jobs.text_jobs import raw_records


# Reference SQL (DuckDB, tables as views under their names) for the jobs below
# whose result plain SQL can state exactly.
_COUNTED_CTE = """
counted AS (
    SELECT DISTINCT ON (req_id) req_id, ts, received_at
    FROM api_requests WHERE path <> '/metrics')"""

WINDOW_REQUEST_COUNTS_SQL = f"""
WITH {_COUNTED_CTE},
windows AS (
    SELECT floor(epoch_us(ts) / 15000000)::BIGINT AS w, count(*) AS requests
    FROM counted GROUP BY 1)
SELECT make_timestamp(w * 15000000) AS window_start, make_timestamp((w + 1) * 15000000) AS window_end,
       requests, (sum(requests) OVER (ORDER BY w))::BIGINT AS running_total
FROM windows
"""

DAILY_ARRIVAL_LAG_SQL = f"""
WITH {_COUNTED_CTE}
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 15) AS late_requests,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_lag_seconds
FROM counted GROUP BY 1
"""

PREFIX_VOLUMES_SQL = """
SELECT bucket,
       CASE WHEN strpos(object_name, '/') > 0 THEN substr(object_name, 1, strpos(object_name, '/')) ELSE '' END
           AS prefix,
       count(*) AS objects, count(*) FILTER (WHERE octet_length(content) = 0) AS empty_objects,
       sum(octet_length(content))::BIGINT AS bytes
FROM stored_objects GROUP BY 1, 2
"""


# An object name that can be stored, and a bucket that is one plain segment.
STORABLE_NAME_SQL = """(object_name <> '' AND NOT starts_with(object_name, '/') AND NOT ends_with(object_name, '/')
     AND NOT list_has_any(string_split(object_name, '/'), ['', '.', '..'])
     AND bucket <> '' AND strpos(bucket, '/') = 0 AND NOT starts_with(bucket, '.'))"""

UPLOAD_STATUS_SQL = f"""
SELECT bucket, object_name,
       CASE WHEN {STORABLE_NAME_SQL}
             AND count(*) OVER (PARTITION BY bucket, object_name) = 1 THEN 'written' ELSE 'rejected' END AS status,
       octet_length(content)::BIGINT AS bytes
FROM stored_objects
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "api_requests")


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted requests per 15-second window with the running total."""
    return R.request_counts(_log(spark, data_dir))


def request_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: counted requests, late arrivals and the worst delay."""
    return R.request_arrival_lag(_log(spark, data_dir))


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stored_objects")


def upload_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every stored_objects row under a fresh store root; per-row status."""
    return O.upload_objects(_objects(spark, data_dir), fresh_dir(spark, "store"))


def object_prefix_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes per bucket and top-level folder."""
    return O.object_prefix_sizes(_objects(spark, data_dir))


def object_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload to a fresh root, download everything back, compare bytes."""
    objects = _objects(spark, data_dir)
    root = fresh_dir(spark, "store")
    report_dir = fresh_dir(spark, "upload_report")
    O.upload_objects(objects, root).write.parquet(report_dir)
    report = spark.read.parquet(report_dir)
    return O.roundtrip_check(objects, report, O.download_objects(spark, root))


def _classifier_dir(corpus_dir: str) -> str:
    """A new folder beside a saved corpus, for one trained classifier."""
    return f"{corpus_dir}-classifier-{uuid.uuid4().hex[:12]}"


def train_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the cleaned, label-encoded train split; predict val labels."""
    directory = ensure_corpus(spark, data_dir)
    return M.train_and_score(C.load_corpus(spark, directory), _classifier_dir(directory))


def evaluate_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per class on the test split, which neither cleaning nor training has seen.

    Test text is saved raw, so it is cleaned here with the state fitted on train."""
    directory = ensure_corpus(spark, data_dir)
    out_dir = _classifier_dir(directory)
    M.train_and_score(C.load_corpus(spark, directory), out_dir)
    settings = CleanSettings()
    state = C.CleanState.load(spark, directory, settings)
    test = C.with_split(raw_records(spark, data_dir), settings).where(F.col("split") == "test")
    return M.evaluate_saved(C.apply_clean_state(test, state, clean_test=True), state.label_df(spark), out_dir)
