"""Access to the lake's input tables stored as one Parquet data set per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet data set `name` inside `folder`."""
    return os.path.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight lines as read from the uploads: every flight column is text."""
    return read_table(spark, folder, "flight_records")


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object that landed in the raw folder tree."""
    return read_table(spark, folder, "uploads")


def aircraft_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Reported legs of each aircraft, with tail numbers."""
    return read_table(spark, folder, "aircraft_legs")


def run_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log records of the refresh job."""
    return read_table(spark, folder, "run_events")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a second sender's CSV files, not yet parsed."""
    return read_table(spark, folder, "feed_lines")
