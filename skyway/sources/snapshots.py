"""Partitioned Parquet tables that readers see whole while they change.

A change writes its partitions into a folder of its own and then adds one small
file: the list of the folders that make up the table from now on. Readers take
the newest list, so all partitions of a change appear at once, and the files of a
reader that is still busy stay where they are. A change that breaks a rule or
stops half-way has no list, so nobody sees it. One writer works at a time; of
two, the later one fails.

Files that no list of interest names any more can be expired by age, outside
this library.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyway.operators.quality import Rule, enforce_counts, violation_counts

LIST_SCHEMA = "written_at timestamp, label string, by array<string>, schema string, folders map<string, string>, version long"


def rebalanced(df: DataFrame, by: list[str]) -> DataFrame:
    """`df` laid out for a partitioned write: few tasks per partition value,
    hot values split, small ones packed (adaptive REBALANCE)."""
    return df.hint("rebalance", *by)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet data set at `path`, or None while nothing has been written there."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as e:
        cond = e.getCondition() or ""
        if "PATH_NOT_FOUND" in cond or "UNABLE_TO_INFER_SCHEMA" in cond:
            return None
        raise


def partition_name(by: Sequence[str], values: Mapping[str, int]) -> str:
    """Folder name of a partition, such as `year=2023/month=1`. Partition values are whole numbers."""
    return "/".join(f"{column}={values[column]}" for column in by)


def date_partitions(by: Sequence[str], dates: Iterable[dt.date]) -> set[str]:
    """The partitions, by year, month or day, in which the given dates lie."""
    return {partition_name(by, {"year": d.year, "month": d.month, "day": d.day}) for d in dates}


@dataclass(frozen=True)
class Snapshot:
    """A table as one of its lists describes it."""

    root: str
    version: int
    label: str | None
    by: list[str]
    schema: T.StructType
    folders: dict[str, str]  # the change that wrote each partition

    def path(self, partition: str) -> str:
        return f"{self.root}/data/change={self.folders[partition]}/{partition}"

    def read(self, spark: SparkSession, partitions: Iterable[str] | None = None) -> DataFrame:
        """The rows of all partitions, or of those given; no other folder is listed or opened."""
        chosen = [p for p in (self.folders if partitions is None else partitions) if p in self.folders]
        if not chosen:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*[self.path(p) for p in sorted(chosen)]).drop("change")

    def changed_since(self, earlier: Snapshot | None) -> set[str]:
        """Partitions that were written, replaced or removed after `earlier`."""
        before = earlier.folders if earlier else {}
        return {p for p in before.keys() | self.folders.keys() if before.get(p) != self.folders.get(p)}


def lists(spark: SparkSession, root: str) -> DataFrame | None:
    """Every version of the table with its label and folders, None before the first."""
    return read_if_present(spark, f"{root.rstrip('/')}/lists", LIST_SCHEMA)


def snapshot(spark: SparkSession, root: str, version: int | None = None) -> Snapshot | None:
    """The table at `root` now or as of a version; None if there is no such table."""
    found = lists(spark, root)
    if found is not None and version is None:
        version = found.agg(F.max("version")).first()[0]
    row = found.where(F.col("version") == version).first() if version is not None and found is not None else None
    if row is None:
        return None
    return Snapshot(root.rstrip("/"), row["version"], row["label"], row["by"], T.StructType.fromJson(json.loads(row["schema"])), row["folders"])


def replace_partitions(df: DataFrame, root: str, by: Sequence[str], partitions: Iterable[str] | None = None,
                       rules: Sequence[Rule] = (), label: str | None = None,
                       max_records_per_file: int = 5_000_000) -> dict[str, int]:
    """Put the rows of `df` in the place of `partitions`, or of the whole table.

    The rules are counted while the rows are written, so nothing is read twice; a
    fatal one raises before the table changes. A partition in `partitions` for which
    `df` has no rows is gone afterwards. `label` says in the list what the change
    was. Returns how many rows violate each rule.
    """
    spark, root, by = df.sparkSession, root.rstrip("/"), list(by)
    before = snapshot(spark, root)
    change = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    seen = Observation()
    counted = rebalanced(df, by).observe(seen, *violation_counts(rules), F.collect_set(F.struct(*by)).alias("_written"))
    (counted.write.option("compression", "snappy").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*by).parquet(f"{root}/data/change={change}"))
    violations = enforce_counts(rules, seen.get)

    folders = {} if partitions is None or before is None else {p: c for p, c in before.folders.items() if p not in set(partitions)}
    folders |= {partition_name(by, row.asDict()): change for row in seen.get["_written"]}
    columns = [f for f in df.schema.fields if f.name not in by] + [df.schema[c] for c in by]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in columns]).json()
    version = before.version + 1 if before else 1
    row = (dt.datetime.now(dt.timezone.utc), label, by, schema, folders, version)
    # One file, which appears whole; a second writer finds the version taken and fails.
    (spark.createDataFrame([row], LIST_SCHEMA).drop("version").coalesce(1)
     .write.parquet(f"{root}/lists/version={version}"))
    return violations
