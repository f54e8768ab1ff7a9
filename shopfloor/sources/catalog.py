"""Catalog tables for the star: declare them once, point them at the newest published version.

``create_star_tables`` creates a database and the five typed Parquet tables
if they are absent and lists the database's tables. ``point_star_tables``
re-points each table at the newest committed version of a table store, so
SQL users see the published star by name. ``publish_star_catalog`` instead
gives the tables contents of their own, copied from a stored star. (Parquet tables accept neither
primary keys nor NOT NULL; those rules are checked by the validation jobs.)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schema import STAR_ORDER, STAR_TABLES
from shopfloor.sources.star import Star
from shopfloor.sources.store import TableStore

_SQL_TYPES = {"LongType()": "BIGINT", "IntegerType()": "INT", "StringType()": "STRING",
              "DateType()": "DATE", "BooleanType()": "BOOLEAN"}


def _ddl_columns(table: str) -> str:
    return ", ".join(f"{name} {_SQL_TYPES[repr(t)]}" for name, t in STAR_TABLES[table])


def create_star_tables(spark: SparkSession, database: str, location: str | None = None) -> DataFrame:
    """Create the database and the five star tables when absent; return the table listing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for table in STAR_ORDER:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({_ddl_columns(table)}) USING parquet")
    return spark.sql(f"SHOW TABLES IN {database}")


def point_star_tables(spark: SparkSession, database: str, store_root: str) -> str:
    """Point each catalog table at the newest committed star version; returns that version."""
    store = TableStore(spark, store_root)
    version = store.latest("fact_oee_daily")
    if version is None:
        raise FileNotFoundError(f"no committed star under {store_root}")
    for table in STAR_ORDER:
        path = f"{store_root.rstrip('/')}/{version}/{table}.parquet"
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(f"CREATE TABLE {database}.{table} ({_ddl_columns(table)}) USING parquet LOCATION '{path}'")
    return version


def publish_star_catalog(star: Star, database: str = "shopfloor_oee") -> DataFrame:
    """Declare the star's tables in a schema if absent, replace their contents, and list them.

    Dimensions are loaded first and the fact last; every stored row is taken as
    it is. Returns table_name, columns and rows as the catalog then shows them.
    Other tables of the schema are neither changed nor listed. A rerun gives the
    same tables.

    Each table is declared with its own folder under the schema's location, so a
    session whose catalog lives in memory finds the tables of an earlier one and
    can declare them again.
    """
    spark = star.fact_oee_daily.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{database}`")
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    for name in STAR_ORDER:
        stored = star.table(name)
        columns = ", ".join(f"`{column}` {kind}" for column, kind in stored.dtypes)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({columns}) USING parquet LOCATION '{location}/{name}'")
        stored.write.insertInto(f"`{database}`.{name}", overwrite=True)
    listed = sorted(t.name for t in spark.catalog.listTables(database) if t.name in STAR_ORDER)
    return reduce(DataFrame.unionAll, [
        spark.table(f"`{database}`.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(spark.catalog.listColumns(f"`{database}`.{name}"))).cast("bigint").alias("columns"), "rows",
        )
        for name in listed
    ])


# Reference SQL (DuckDB): the listing after publishing.
PUBLISH_STAR_CATALOG_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({len(columns)} AS BIGINT) AS columns, COUNT(*) AS rows FROM {name}"
    for name, columns in STAR_TABLES.items()
)
