"""Silver and gold storage: partitioned Parquet writes, guarded reads and
scan-footprint measurement."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.session import new_run_dir
from skyway.sources.snapshots import read_if_present, snapshot


def merge_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Rewrite only the partitions of `path` that `df` has rows for."""
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(*by).parquet(path))


def write_single_file(df: DataFrame, path: str) -> None:
    """Overwrite a small aggregate table as one Snappy Parquet file."""
    df.coalesce(1).write.mode("overwrite").option("compression", "snappy").parquet(path)


def publish_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each named table to `root/name/`; returns the paths.

    All tables are computed into a staging folder first, so a table that fails
    leaves every published one as it was.
    """
    staged = {name: f"{new_run_dir(df.sparkSession, 'publish')}/{name}" for name, df in tables.items()}
    for name, df in tables.items():
        write_single_file(df, staged[name])
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    for name, df in tables.items():
        write_single_file(df.sparkSession.read.parquet(staged[name]), paths[name])
    return paths


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Partitioned silver with `year, month, day` restored from folder names.

    A table that changes in place (see `snapshots`) is read as it is now, and stays
    so for this DataFrame however long it takes; any other folder is read as it lies.
    """
    found = snapshot(spark, path)
    return found.read(spark) if found else spark.read.parquet(path)


def require_non_empty(spark: SparkSession, path: str) -> DataFrame:
    """Read silver, refusing a missing data set and one without rows.

    Raises FileNotFoundError when nothing is at `path` and ValueError when
    it holds no data files or no rows.
    """
    try:
        df = read_silver(spark, path)
    except AnalysisException as e:
        cond = e.getCondition() or ""
        if "PATH_NOT_FOUND" in cond:
            raise FileNotFoundError(f"silver not found at {path}") from e
        if "UNABLE_TO_INFER_SCHEMA" in cond:
            raise ValueError(f"silver at {path} holds no data files") from e
        raise
    if df.isEmpty():
        raise ValueError(f"silver at {path} has no rows")
    return df


def scan_footprint(df: DataFrame, label: str, partition_cols: list[str]) -> DataFrame:
    """Partitions, files and bytes a scan reads, and the rows it returns.

    Uses the file source's hidden `_metadata` column, so the numbers are
    those of the files the (possibly pruned) scan actually opens.
    """
    per_file = df.groupBy(F.col("_metadata.file_path").alias("_f")).agg(
        F.first("_metadata.file_size").alias("_bytes"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.first(c).alias(c) for c in partition_cols],
    )
    return per_file.agg(
        F.lit(label).alias("scan"),
        F.count_distinct(*partition_cols).alias("partitions"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_bytes").cast("long").alias("bytes"),
        F.sum("_rows").cast("long").alias("rows"),
    )


def partition_filter(values: dict[str, int]) -> Column:
    """Equality filter on partition columns; pruned at planning time."""
    cond = F.lit(True)
    for k, v in values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond
