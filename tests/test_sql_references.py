"""Queries whose result plain SQL can state, compared with DuckDB over the
same tables at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from lexforge.jobs import corpus_jobs, service_jobs, text_jobs
from tests.conftest import same_rows

CASES = [
    (text_jobs.split_dataset, text_jobs.RECORD_SPLITS_SQL),
    (text_jobs.split_by_group, text_jobs.PAIR_SPLITS_SQL),
    (text_jobs.collapse_whitespace, text_jobs.COLLAPSED_WHITESPACE_SQL),
    (text_jobs.remove_punctuation, text_jobs.PUNCTUATION_AS_SPACES_SQL),
    (text_jobs.handle_numbers, text_jobs.DIGIT_RUNS_AS_SPACES_SQL),
    (text_jobs.add_special_tokens, text_jobs.MARKED_TEXT_SQL),
    (text_jobs.subsequence_filter, text_jobs.SUBSEQUENCE_AXC_SQL),
    (text_jobs.probe_match_counts, text_jobs.PROBE_MATCH_COUNTS_SQL),
    (corpus_jobs.label_encode, corpus_jobs.LABEL_IDS_SQL),
    (corpus_jobs.one_hot_encode, corpus_jobs.ONE_HOT_LABELS_SQL),
    (corpus_jobs.split_label_counts, corpus_jobs.SPLIT_LABEL_SHARES_SQL),
    (corpus_jobs.rebalance_under, corpus_jobs.UNDERSAMPLED_CLASSES_SQL),
    (corpus_jobs.rebalance_over, corpus_jobs.OVERSAMPLED_CLASSES_SQL),
    (corpus_jobs.shuffle_rows, corpus_jobs.SHUFFLED_POSITIONS_SQL),
    (corpus_jobs.batch_rows, corpus_jobs.SHUFFLED_BATCHES_SQL),
    (service_jobs.request_counts, service_jobs.WINDOW_REQUEST_COUNTS_SQL),
    (service_jobs.request_arrival_lag, service_jobs.DAILY_ARRIVAL_LAG_SQL),
    (service_jobs.object_prefix_sizes, service_jobs.PREFIX_VOLUMES_SQL),
    (service_jobs.upload_objects, service_jobs.UPLOAD_STATUS_SQL),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    same_rows(job(spark, path), duck(path).execute(sql).fetchall())
