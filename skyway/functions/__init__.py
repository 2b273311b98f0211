"""Column expressions shared by the operators."""

from skyway.functions.parsing import parse_iso_date, parse_number, parse_iso_timestamp, is_number_text

__all__ = ["parse_iso_date", "parse_number", "parse_iso_timestamp", "is_number_text"]
