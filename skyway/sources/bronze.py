"""Reader for the raw CSV upload tree (bronze).

Uploads land as CSV files under ingestion-date folders
`raw/flights/year=YYYY/month=MM/day=DD/`. Their headers vary in case, padding,
column set and column order, so a reader that binds columns by position would
silently misread some files. Here the first line of every file is its header:
files are read together with those that share it, and the groups are united by
column name. No value is typed, trimmed or inferred; a column a file lacks is
NULL, and columns outside the flight schema pass through. Files stay splittable
unless `multi_line` is set for quoted values that span lines.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyway import schema as S

# Marker the CSV parser returns for a quoted empty field, so it can be told
# apart from an unquoted empty field (NULL) and restored as empty text.
_QUOTED_EMPTY = "\u0001quoted-empty\u0001"


def csv_options(multi_line: bool = False) -> dict[str, str]:
    """CSV options: first line skipped, RFC 4180 quoting, text kept as written.

    An unquoted empty field reads as NULL and a quoted empty field as empty text.
    """
    return {
        "header": "true",
        "enforceSchema": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "mode": "PERMISSIVE",
        "encoding": "UTF-8",
        "nullValue": "",
        "emptyValue": _QUOTED_EMPTY,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def header_names(header: str) -> list[str]:
    """Column names of a header line, trimmed and in lower case.

    Raises ValueError when two of them collide or one is a name that the reader adds.
    """
    names = [name.strip().lower() for name in next(csv.reader([header.lstrip("\ufeff")]), [])]
    taken = {"source_file", *S.UPLOAD_PARTS}
    for name in names:
        if name in taken:
            raise ValueError(f"column {name!r} collides in the header {header!r}")
        taken.add(name)
    return names


def files_by_header(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The CSV files under `base`, as URIs, by their first line. Empty files are left out."""
    lines = spark.read.option("pathGlobFilter", "*.csv").text(base).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
    first = lines.filter("_start = 0").withColumn("_line", F.monotonically_increasing_id()).groupBy("_file").agg(
        F.min_by("value", "_line").alias("_header"))
    groups: dict[str, list[str]] = {}
    for row in first.toLocalIterator():
        groups.setdefault(row["_header"], []).append(row["_file"])
    return groups


def relative_path(file_uri: Column, root: str) -> Column:
    """The part of a file URI below the lake root, URL escapes decoded."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root.rstrip("/"))
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))  # a plus sign is no space in a path
    return F.regexp_extract(decoded, "^.*?" + re.escape(root_path) + "/(.*)$", 1)


def _read_group(spark: SparkSession, root: str, header: str, files: list[str], multi_line: bool) -> DataFrame:
    """The lines of files that share a header, each column as text under its own name."""
    names = header_names(header)
    fields = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in sorted(files)]
    df = spark.read.schema(fields).options(**csv_options(multi_line)).option(
        "basePath", f"{root.rstrip('/')}/raw/flights").csv(paths)
    values = [F.when(F.col(f"_c{i}") == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f"_c{i}")).alias(name)
              for i, name in enumerate(names)]
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("source_file"),
                     *[F.col(p).cast("int").alias(p) for p in S.UPLOAD_PARTS], *values)


def read_bronze(spark: SparkSession, root: str, multi_line: bool = False) -> DataFrame:
    """Every raw CSV line under the lake `root`, bound by header name.

    Returns `source_file` (relative to `root`), INT `year, month, day` of
    the upload folder, every raw flight column as text and then any other
    columns that files have, by name. Repeated lines are kept; files without
    lines and empty folders add no rows. A header whose names collide once
    trimmed and lower-cased raises ValueError.
    """
    groups = files_by_header(spark, f"{root.rstrip('/')}/raw/flights")
    lineage = "source_file string, " + ", ".join(f"{p} int" for p in S.UPLOAD_PARTS)
    known = spark.createDataFrame([], lineage + "".join(f", `{c}` string" for c in S.RAW_COLUMNS))
    parts = [_read_group(spark, root, header, files, multi_line) for header, files in sorted(groups.items())]
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, known)
    return united.select(*known.columns, *sorted(set(united.columns) - set(known.columns)))
