"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on.  ANSI mode stays on (the code uses try_*
# functions where input can be junk); timestamps are zone-free, so the
# session zone never changes a result.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "basketflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package's defaults.

    On a cluster leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages with ``DataFrame.checkpoint()`` into this folder,
    which on a cluster must be shared storage so a lost executor costs
    nothing.  Only a local session (as in tests) without the setting gets a
    fresh local folder, recorded in the session; on a cluster a missing
    setting is an error, never a folder on one machine's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this cluster")
        configured = tempfile.mkdtemp(prefix="basketflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def output_dir(spark: SparkSession) -> str:
    """Folder for job outputs: ``basketflow.output.dir`` when the session
    names one, else an ``outputs`` folder beside the shared checkpoints."""
    configured = spark.conf.get("basketflow.output.dir", None)
    return configured or f"{checkpoint_dir(spark).rstrip('/')}/outputs"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, and a
    job of many steps holds those of all of them.  For queries that run once:
    a DataFrame made in here shuffles anew when it is run again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from several threads and return their
    results by name.  Spark schedules the jobs side by side, so small tables
    written in the same step do not leave the cluster idle.  The first
    failure is raised after all tasks have finished."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
