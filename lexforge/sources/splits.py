"""Saving the train / val / test splits as versions that later runs leave alone.

Layout under the output directory, with versions counted from 1::

    3/train/...               one Parquet folder per split, also for an empty one
    3/val/...
    3/test/...
    3/state/<name>/...        fitted tables (frequent words, labels, ...)
    3/_complete.json          marker: settings, schema and row counts

The marker is written last and appears at once, so a version that has one is whole,
and a run stopped half-way reads as absent.  Every run writes a version of its own:
whoever reads an earlier one is not disturbed.  Two runs must not save to one directory at
the same time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexforge.config import SPLITS
from lexforge.sources import files

MARKER = "_complete.json"


class IncompleteSplitsError(RuntimeError):
    """The directory holds no complete version of the splits, or not the one asked for."""


def _numbers(directory: str) -> list[int]:
    return sorted(int(name) for name in files.folder_names(files.qualified(directory)) if name.isdecimal())


def read_marker(directory: str, version: int) -> dict | None:
    """The version's marker, or None if it has none or lacks a folder."""
    folder = f"{files.qualified(directory)}/{version}"
    raw = files.read_bytes(f"{folder}/{MARKER}")
    if raw is None:
        return None
    try:
        marker = json.loads(raw.decode("utf-8"))
    except ValueError:
        return None
    if not {"schema", "state", "split_column"} <= marker.keys():
        return None
    whole = all(files.is_dir(f"{folder}/{name}") for name in [*SPLITS, *(f"state/{s}" for s in marker["state"])])
    return marker if whole else None


def versions(directory: str) -> list[int]:
    """Numbers of all complete versions, in order."""
    return [n for n in _numbers(directory) if read_marker(directory, n)]


def newest_version(directory: str) -> int | None:
    return next((n for n in reversed(_numbers(directory)) if read_marker(directory, n)), None)


def is_complete(directory: str, settings: dict | None = None) -> bool:
    """True when there is a complete version and, if given, the newest one has ``settings``."""
    version = newest_version(directory)
    return version is not None and (settings is None or read_marker(directory, version)["settings"] == settings)


def save_splits(df: DataFrame, directory: str, settings: dict, *, split: str = "split",
                state: dict[str, DataFrame] | None = None) -> DataFrame:
    """Save ``df`` as a new version, one folder per split, with fitted state tables
    and the completion marker last.  Returns (split, rows) read back."""
    version = max(_numbers(directory), default=0) + 1
    folder = f"{files.qualified(directory)}/{version}"
    files.make_dirs(folder)
    schema = StructType([f for f in df.schema.fields if f.name != split])
    for s in SPLITS:
        df.where(F.col(split) == s).drop(split).write.parquet(f"{folder}/{s}")
    for name, table in (state or {}).items():
        table.coalesce(1).write.parquet(f"{folder}/state/{name}")
    spark = df.sparkSession
    counts = {r[split]: r["rows"] for r in _read_splits(spark, folder, schema, split).groupBy(split).agg(F.count("*").alias("rows")).collect()}
    marker = {"settings": settings, "schema": schema.jsonValue(), "split_column": split,
              "rows": {s: counts.get(s, 0) for s in SPLITS}, "state": sorted(state or {})}
    files.put_bytes(f"{folder}/{MARKER}", json.dumps(marker, sort_keys=True).encode("utf-8"))
    return spark.createDataFrame([(s, counts.get(s, 0)) for s in SPLITS], "split string, rows bigint")


def _read_splits(spark: SparkSession, folder: str, schema: StructType, split: str) -> DataFrame:
    train, val, test = (spark.read.schema(schema).parquet(f"{folder}/{s}").withColumn(split, F.lit(s)) for s in SPLITS)
    return train.unionByName(val).unionByName(test)


def _folder(directory: str, version: int | None) -> tuple[str, dict]:
    number = newest_version(directory) if version is None else version
    marker = None if number is None else read_marker(directory, number)
    if marker is None:
        raise IncompleteSplitsError(f"no complete version{'' if version is None else f' {version}'} in {directory}")
    return f"{files.qualified(directory)}/{number}", marker


def load_splits(spark: SparkSession, directory: str, version: int | None = None) -> DataFrame:
    """The splits of a version, else of the newest, as one DataFrame with a ``split`` column.

    Raises ``IncompleteSplitsError`` when it is absent, unmarked or lacks a folder."""
    folder, marker = _folder(directory, version)
    return _read_splits(spark, folder, StructType.fromJson(marker["schema"]), marker["split_column"])


def load_state(spark: SparkSession, directory: str, name: str, version: int | None = None) -> DataFrame:
    """A fitted state table saved with a version, else with the newest."""
    return spark.read.parquet(f"{_folder(directory, version)[0]}/state/{name}")
