"""Readers and writers: the given Parquet tables, the raw CSV tree, the silver
and gold Parquet layouts, and the session catalog."""
