"""Aggregation, reshaping and ranking operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rounded(c: Column, places: int = 2) -> Column:
    """Round half away from zero, as Spark's `round` does for doubles."""
    return F.round(c, places)


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """`100 * part / whole` rounded; NULL when `whole` is 0 or NULL."""
    return rounded(F.try_divide(100 * part.cast("double"), whole.cast("double")), places)


def rate(part: Column, whole: Column, places: int = 2) -> Column:
    """`(part / whole) * 100` rounded: the share is taken first, as published cancellation rates are."""
    return rounded(F.try_divide(part.cast("double"), whole.cast("double")) * 100, places)


def group_means(df: DataFrame, keys: Sequence[str], means: Mapping[str, str], count_col: str | None = None,
                count_of: str = "*") -> DataFrame:
    """Per group: NULL-skipping means rounded to 2 places, and a count.

    `means` maps output name to input column. The count is of non-NULL
    `count_of` (all rows for "*").
    """
    aggs = [rounded(F.avg(src)).alias(name) for name, src in means.items()]
    if count_col:
        aggs.append(F.count(count_of if count_of != "*" else F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def group_rate(df: DataFrame, keys: Sequence[str], flag: str, count_col: str = "total_flights",
               sum_col: str = "total_flagged", rate_col: str = "rate_pct", count_of: str = "fl_number") -> DataFrame:
    """Per group: a count, the sum of a 0/1 flag, and `(sum / count) * 100` rounded to 2 places."""
    agg = df.groupBy(*keys).agg(
        F.count(count_of).alias(count_col), F.sum(flag).cast("double").alias(sum_col))
    return agg.withColumn(rate_col, rate(F.col(sum_col), F.col(count_col)))


def column_totals(df: DataFrame, cols: Sequence[str], places: int = 0) -> DataFrame:
    """One row of whole-table sums, rounded to `places`, still DOUBLE; NULL for an all-NULL column."""
    return df.agg(*[rounded(F.sum(c).cast("double"), places).alias(c) for c in cols])


def min_support(df: DataFrame, count_col: str, n: int = 10) -> DataFrame:
    """Keep groups whose count is at least `n`."""
    return df.filter(F.col(count_col) >= n)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any `n` rows, in no particular order."""
    return df.limit(n)


def unpivot_measures(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Wide to long, one row per column; NULL values are kept."""
    return df.unpivot(list(ids), list(cols), name, value)


def relabel(col: str, mapping: Mapping[str, str]) -> Column:
    """Exact-match replacement of values; unmapped values stay."""
    expr = F.col(col)
    out = None
    for k, v in mapping.items():
        out = F.when(expr == k, F.lit(v)) if out is None else out.when(expr == k, F.lit(v))
    return out.otherwise(expr) if out is not None else expr


def order_desc(value: str, *ties: str) -> list[Column]:
    """Descending on `value` with NULLs last, ties by `ties` ascending."""
    return [F.col(value).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]]


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first `k` rows under `order`; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each group under `order`, numbered 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def share_of_group(value: str, groups: Sequence[str], places: int = 2) -> Column:
    """`100 * value / sum(value)` over the group, NULL values skipped in the sum."""
    total = F.sum(value).over(Window.partitionBy(*groups))
    return pct(F.col(value), F.when(total != 0, total), places)
