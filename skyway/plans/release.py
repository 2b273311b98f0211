"""Publish silver and gold together, as one release of the lake.

Every release has its own folder and its own partitions in the catalog. The
tables that readers use are views which show the one release that the view
`current_release` names. Changing that name is a single catalog update, so all
six tables switch at once, and a stop at any point leaves one whole release.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway import schema as S
from skyway.plans import pipeline as P
from skyway.plans import silver as SV
from skyway.sources import catalog as C
from skyway.sources import snapshots as SN

SILVER_TABLE = "silver_flights"
RELEASE_TABLES = {SILVER_TABLE: S.CATALOG_SILVER_COLUMNS, **{
    name: [*columns, ("ingestion_timestamp", "TIMESTAMP")] for name, columns in P.GOLD_COLUMNS.items()}}


def _partitions(table: str) -> list[str]:
    return ["release", *(S.SILVER_PARTITIONS if table == SILVER_TABLE else [])]


def create_release_catalog(spark: SparkSession, database: str, root: str) -> None:
    """Create the tables and views that readers use, empty until the first release."""
    C.create_database(spark, database, f"{root}/catalog")
    if not spark.catalog.tableExists(f"{database}.current_release"):
        spark.sql(f"CREATE VIEW {database}.current_release AS SELECT CAST(NULL AS STRING) AS release")
    for table, columns in RELEASE_TABLES.items():
        parts = _partitions(table)
        typed = [*columns, ("release", "STRING"), *[(p, "INT") for p in parts[1:]]]
        ddl = ", ".join(f"`{c}` {t}" for c, t in typed)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table}_releases ({ddl}) USING PARQUET "
                  f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{root}/catalog/{table}_releases'")
        shown = ", ".join(f"`{c}`" for c, _ in typed if c != "release")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{table} AS SELECT {shown} FROM {database}.{table}_releases "
                  f"WHERE release = (SELECT release FROM {database}.current_release)")


def current_release(spark: SparkSession, database: str) -> str | None:
    """The release that readers see, None before the first."""
    return spark.table(f"{database}.current_release").first()["release"]


def _add_partitions(spark: SparkSession, database: str, release: str, folder: str) -> None:
    """Register a release's files; nobody sees them before the switch."""
    silver = SN.snapshot(spark, f"{folder}/{SILVER_TABLE}")
    found = " ".join(f"PARTITION (release='{release}', {day.replace('/', ', ')}) LOCATION '{silver.path(day)}'"
                     for day in silver.folders)
    spark.sql(f"ALTER TABLE {database}.{SILVER_TABLE}_releases ADD {found}")
    for table in P.GOLD_COLUMNS:
        spark.sql(f"ALTER TABLE {database}.{table}_releases ADD PARTITION (release='{release}') LOCATION '{folder}/{table}'")


def _drop_partitions(spark: SparkSession, table: str, release: str) -> None:
    """Take a release out of the catalog; the tables are external, so its files stay."""
    found = [r["partition"].split("/") for r in spark.sql(f"SHOW PARTITIONS {table} PARTITION (release='{release}')").collect()]
    specs = [", ".join("{}='{}'".format(*part.split("=", 1)) for part in parts) for parts in found]
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(f'PARTITION ({s})' for s in specs)}")


def publish_release(spark: SparkSession, raw: DataFrame, uploads: DataFrame, database: str, root: str) -> str:
    """Rebuild silver and gold from raw lines and show them to readers all at once.

    A rebuild that breaks a fatal rule or yields no flights raises and leaves
    the release before it in place. The replaced release leaves the catalog
    after the switch; its files stay for queries still reading them, until
    storage expires them. Returns the new release's name.
    """
    root = root.rstrip("/")
    create_release_catalog(spark, database, root)
    at = SV.run_stamp()
    release = f"{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{root}/releases/{release}"
    P.bronze_to_silver(raw, uploads, f"{folder}/{SILVER_TABLE}", at)
    P.silver_to_gold(spark, f"{folder}/{SILVER_TABLE}", folder, at)
    _add_partitions(spark, database, release, folder)

    replaced = current_release(spark, database)
    spark.sql(f"ALTER VIEW {database}.current_release AS SELECT '{release}' AS release")
    if replaced is not None:
        for table in RELEASE_TABLES:
            _drop_partitions(spark, f"{database}.{table}_releases", replaced)
    return release


def visible_tables(spark: SparkSession, database: str) -> DataFrame:
    """Rows and flight-date partitions that readers find in each table; NULL before the first release."""
    published = F.lit(current_release(spark, database) is not None)
    reports = []
    for table in RELEASE_TABLES:
        days = F.count_distinct(*S.SILVER_PARTITIONS) if table == SILVER_TABLE else F.lit(0).cast("long")
        reports.append(spark.table(f"{database}.{table}").agg(
            F.count(F.lit(1)).alias("row_count"), days.alias("partition_count")).select(
            F.lit(table).alias("table_name"),
            *[F.when(published, F.col(c)).alias(c) for c in ("row_count", "partition_count")]))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
