"""Reading raw extracts and writing job outputs.

Extracts live in one folder, one table per name (``<folder>/<table>.parquet``
by default).  ``Extracts`` reads them with their declared schemas and offers
the *current* view of each table: the latest version of every id, which is
what all reports run on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketflow.operators.versions import latest_version
from basketflow.sources.outputs import CSV_OPTIONS, latest_run, read_latest, write_run
from basketflow.sources.schemas import EXTRACTS, SOURCE_TABLES


def read_extract(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema.

    Parquet scans keep predicate pushdown and column pruning, so a report that
    needs three columns of a wide table reads only those three.
    """
    schema = SOURCE_TABLES[table]
    path = f"{data_dir.rstrip('/')}/{table}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.csv(path, header=True, escape='"', multiLine=True)
    return reader.format(fmt).load(path)


CURRENT_DIR_CONF = "basketflow.current.dir"


class Extracts:
    """The raw extracts of one folder, raw or reduced to their current rows.

    On a cluster the current rows of every table can be materialized once
    per night with ``snapshot_current``; when the session names that folder
    in ``basketflow.current.dir``, ``current`` reads the snapshot instead of
    re-deduplicating the raw extracts in every report.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.current_dir = spark.conf.get(CURRENT_DIR_CONF, None)

    def raw(self, table: str) -> DataFrame:
        """All rows as sent, copies and lineage columns included."""
        return read_extract(self.spark, self.data_dir, table, self.fmt)

    def current(self, table: str) -> DataFrame:
        """Latest version of every id: greatest (extract_date, line_no)."""
        if self.current_dir:
            return read_latest(self.spark, f"{self.current_dir.rstrip('/')}/{table}")
        _, key = EXTRACTS[table]
        return latest_version(self.raw(table), key)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_values: list[str] | None = None) -> DataFrame:
    """Read a header CSV.  With a schema nothing is inferred; quotes are
    escaped by doubling; ``null_values`` lists extra tokens read as NULL."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if null_values:
        tokens = list(null_values)
        df = df.select([
            F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields])
    return df


def read_table(spark: SparkSession, path: str, fmt: str = "csv",
               schema: StructType | None = None) -> DataFrame:
    """Read any Spark file format (csv, json, parquet, orc)."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_csv(df: DataFrame, base: str) -> str:
    """Write a header CSV folder as a new run under ``base`` (the newest run
    supersedes earlier ones; see ``sources.outputs``) and return its path.
    Every executor writes its own part; nothing passes through the driver.
    Values keep their leading and trailing spaces (Spark trims them unless
    told not to)."""
    return write_run(df, base, "csv", options=CSV_OPTIONS)


def read_csv_output(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest CSV run written by ``write_csv``."""
    path = latest_run(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed run under {base}")
    return read_csv(spark, path, schema)


def materialize(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a result as a Parquet snapshot (a new run under ``base`` that
    supersedes the previous one) and return the stored copy.  Running it
    again is the refresh."""
    path = write_run(df, base, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views so users can query them in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 1000, mode: str = "append") -> None:
    """Write to a relational table over JDBC in batches of ``batch_size``.
    Each Spark partition commits on its own; load into a staging table and
    publish it with one statement where the whole load must be atomic."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_with_fallback(spark: SparkSession, table: str, preferred_dir: str, fallback_dir: str,
                       fmt: str = "parquet") -> DataFrame:
    """Read ``table`` from ``preferred_dir`` (say, the cleaned zone) and fall
    back to ``fallback_dir`` (the raw zone) only when it is not there."""
    from pyspark.errors import AnalysisException
    try:
        df = read_extract(spark, preferred_dir, table, fmt)
        df.schema  # resolves the path now, so a missing folder falls back here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return read_extract(spark, fallback_dir, table, fmt)


def snapshot_current(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the current rows of every extract under ``out_dir`` (one folder
    per table; each call adds a run that supersedes the last) and return the
    run paths.  Each table is written hash-partitioned on its id, the layout
    the deduplication leaves behind, so no extra shuffle is spent on the
    write.  Point ``basketflow.current.dir`` at ``out_dir`` to make reports
    read the newest snapshot."""
    x = Extracts(spark, data_dir)
    x.current_dir = None
    return {table: write_run(x.current(table), f"{out_dir.rstrip('/')}/{table}") for table in EXTRACTS}
