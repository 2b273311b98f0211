"""Cleaning operators: names, types, missing keys, defaults and duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.functions.parsing import parse_number


def normalize_names(names: Sequence[str]) -> list[str]:
    """Strip surrounding white space from each name and lower-case it."""
    return [n.strip().lower() for n in names]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its stripped, lower-cased name.

    Raises ValueError when two names become equal, since a job could not tell
    the columns apart afterwards.
    """
    names = normalize_names(df.columns)
    seen: set[str] = set()
    dupes = sorted({n for n in names if n in seen or seen.add(n)})
    if dupes:
        raise ValueError(f"column names collide after normalising: {dupes}")
    return df.toDF(*names)


def cast_numeric(df: DataFrame, cols: Sequence[str], to: str = "float") -> DataFrame:
    """Parse each listed column that exists into a number of type `to`.

    Bad text becomes NULL (see `parse_number`). The columns go through one expression
    as an array: with an expression for each, the code that Spark generates for a wide
    table is too long for the JVM to compile, and runs interpreted.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    parsed = df.withColumn("_numbers", F.transform(F.array(*present), lambda text: parse_number(text, to)))
    return parsed.withColumns({c: F.col("_numbers")[i] for i, c in enumerate(present)}).drop("_numbers")


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is NULL."""
    return df.dropna(how="any", subset=list(keys))


def fill_defaults(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Replace NULL in the given columns with their default value."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present)


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under `order_by`.

    Planned as one hash shuffle on the key, a sort within partitions and a
    window; Spark adds a partial group limit before the shuffle so duplicates
    are dropped map-side. The order must be total for the survivor to be the
    same under any partitioning.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
