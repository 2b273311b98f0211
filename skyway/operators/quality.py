"""Data-quality rules evaluated in one aggregate pass."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

FATAL = "fatal"
WARNING = "warning"


@dataclass(frozen=True)
class Rule:
    """A named predicate that marks a row as violating the rule.

    A NULL predicate is not a violation.
    """

    name: str
    severity: str
    predicate: Column


class ValidationError(ValueError):
    """Raised when a fatal rule finds violating rows."""


def rule_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: `rule, severity, violations, passed`.

    All rules are counted by a single aggregate, so the data is read once.
    """
    counts = df.agg(*[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)])
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"), F.col(f"_r{i}").alias("violations"))
        for i, r in enumerate(rules)
    ])
    return (
        counts.select(F.inline(rows))
        .withColumn("violations", F.col("violations").cast("long"))
        .withColumn("passed", F.col("violations") == 0)
    )


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """An aggregate for each rule, under the rule's name, that counts violating rows."""
    return [F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(r.name) for r in rules]


def enforce_counts(rules: Sequence[Rule], counts: Mapping[str, int]) -> dict[str, int]:
    """`enforce` for rules that were counted before, as by `violation_counts` during a write."""
    return _act_on({r.name: (r.severity, counts[r.name]) for r in rules})


def enforce(df: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """Evaluate the rules; raise on a fatal violation, log warnings.

    Returns the violation count of every rule.
    """
    report = {r["rule"]: (r["severity"], r["violations"]) for r in rule_report(df, rules).collect()}
    return _act_on(report)


def enforce_with(df: DataFrame, rules: list[Rule], *extra: Column) -> tuple[dict[str, int], list]:
    """`enforce`, computing `extra` aggregates in the same pass; returns the
    violation counts and the extra values."""
    counts = df.agg(*[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)],
                    *[e.alias(f"_x{j}") for j, e in enumerate(extra)]).first()
    report = {r.name: (r.severity, counts[f"_r{i}"]) for i, r in enumerate(rules)}
    return _act_on(report), [counts[f"_x{j}"] for j in range(len(extra))]


def _act_on(report: dict[str, tuple[str, int]]) -> dict[str, int]:
    for name, (severity, n) in report.items():
        if n and severity == FATAL:
            raise ValidationError(f"Validation failed: {n} rows violate {name}.")
        if n and severity == WARNING:
            log.warning("%d rows violate %s; they are kept.", n, name)
    return {name: n for name, (_, n) in report.items()}
