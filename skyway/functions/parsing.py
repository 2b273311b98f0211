"""Text-to-value parsing that never throws.

Spark 4 runs with ANSI mode on, where a bad cast raises. Raw flight text is
dirty by design, so every parse here turns bad input into NULL instead, and
stays inside whole-stage codegen (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The usual case of it, spaces around it included: so few digits that no numeric type
# overflows to infinity. Without groups it matches faster.
SHORT_NUMBER_PATTERN = r"^ *[+-]?[0-9]{1,30}\.?[0-9]{0,8} *\z"

# A date written as four-digit year, two-digit month and two-digit day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the space-trimmed text is a finite decimal number; NULL for NULL."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column, to: str = "float") -> Column:
    """The number a space-trimmed text denotes, as `to`; NULL when it is not one.

    `NaN`, `Infinity`, empty text, `1f` and other tokens Spark's cast would accept
    or reject inconsistently all become NULL, and so does a value too large for
    the target type. Short plain numbers are cast once; only other texts need
    the check for infinity.
    """
    text = _col(c)
    value = text.try_cast(to)  # a cast ignores the spaces itself
    return F.when(text.rlike(SHORT_NUMBER_PATTERN), value).when(
        is_number_text(text) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_iso_date(c: str | Column) -> Column:
    """A `yyyy-MM-dd` text naming a real calendar day as a DATE, else NULL.

    The whole text must match (no padding, no single-digit month or day), and
    impossible days such as 2023-02-30 become NULL.
    """
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def parse_iso_timestamp(c: str | Column) -> Column:
    """An ISO-8601 timestamp text (such as 2023-08-15T20:43:14.300Z) as a TIMESTAMP, else NULL."""
    return F.try_to_timestamp(_col(c))
