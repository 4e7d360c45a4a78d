"""Session helpers: shared work folders and table paths.

Jobs that write intermediate or final folders put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), so every executor sees the
same files and a lost executor's work can be redone from them.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers, once per context.

    Vectorized UDFs run in executor Python processes, which may not have the
    package installed; it is zipped in memory, written under the shared
    folder and added with addPyFile."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    from lexforge.sources.files import write_bytes

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{fresh_dir(spark, 'package')}/lexforge.zip"
    write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    ensure_importable(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    Uses the session's checkpoint folder.  Only a local-mode session without one
    gets a fresh temporary folder, which is then also set as its checkpoint
    folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="lexforge-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, named after the job."""
    return f"{shared_root(spark)}/lexforge/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder path that is the same for the same key, also in later applications.

    Spark's own checkpoint folder is new in each application, so this one lies beside it
    in the configured folder."""
    digest = hashlib.sha256(key.encode("utf-8")).hexdigest()[:16]
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/lexforge/{name}-{digest}"


def staged(df: DataFrame, name: str, *by: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder, in a folder for each value of ``by``, and read it back.

    This cuts the lineage: work done so far survives lost executors, and a table
    that is used several times is computed once.  Spark reads thousands of rows of a file
    at once, so rows of many megabytes need a small ``rows_per_file`` (0: no limit)."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
