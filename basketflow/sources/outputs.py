"""Run-versioned outputs: every run writes a new folder, nothing is deleted.

A job that "replaces the last run" writes ``<base>/run=<run id>`` next to
the earlier runs instead of overwriting ``<base>``: run ids sort by time, and
readers take the newest run that committed (has ``_SUCCESS``).  A failed or
half-written run is never seen, a reader of the previous run is never
disturbed, and no path handed to the library is ever removed by it; how long
old runs are kept is a retention decision for the storage owner.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_PREFIX = "run="


def new_run_id() -> str:
    """A run id that sorts by start time (UTC, microseconds) and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, in any store that Spark reads."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def file_states(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Name, length and time of change of the file ``path``, or of the files in the folder ``path``."""
    fs, jpath = _fs(spark, path)
    found = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(jpath) if s.isFile()]
    return {state for state in found if state[0][0] not in "._"}


def committed_runs(spark: SparkSession, base: str) -> list[str]:
    """Paths of the committed runs under ``base``, oldest first."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    runs = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(RUN_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                runs.append(status.getPath().toString())
    return sorted(runs)


def latest_run(spark: SparkSession, base: str) -> str | None:
    runs = committed_runs(spark, base)
    return runs[-1] if runs else None


def write_run(df: DataFrame, base: str, fmt: str = "parquet", partition_by: list[str] | None = None,
              options: dict[str, object] | None = None) -> str:
    """Write ``df`` as a new run under ``base`` and return the run's path.
    The target never exists beforehand, so nothing is overwritten."""
    path = f"{base.rstrip('/')}/{RUN_PREFIX}{new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_counted(df: DataFrame, base: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  options: dict[str, object] | None = None) -> tuple[str, int]:
    """Like ``write_run``, and return also how many rows were written.  They are
    counted on their way to the files, so the new run need not be read for it."""
    written = Observation()
    path = write_run(df.observe(written, F.count(F.lit(1)).alias("rows")), base, fmt, partition_by, options)
    return path, written.get["rows"]


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet",
                options: dict[str, object] | None = None) -> DataFrame:
    """Read the newest committed run under ``base``."""
    path = latest_run(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed run under {base}")
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
