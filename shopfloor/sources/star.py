"""Reading the stored star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schema import STAR_ORDER, STAR_TABLES
from shopfloor.sources.store import TableStore


@dataclass
class Star:
    """The five tables of the star schema as DataFrames.

    ``fact_keys_unique`` is true when FACT_SK is known to be unique (a star
    this library published after validating it); readers then skip the
    de-duplication shuffle that an arbitrary stored fact needs.
    """

    dim_machine: DataFrame
    dim_date: DataFrame
    dim_shift: DataFrame
    dim_downtime_reason: DataFrame
    fact_oee_daily: DataFrame
    fact_keys_unique: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    def map(self, fn) -> "Star":
        return Star(**{name: fn(name, df) for name, df in self.tables().items()},
                    fact_keys_unique=self.fact_keys_unique)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder that holds ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    """The star as stored in ``tables_dir`` (one Parquet dataset per table), columns in stored order."""
    return Star(**{
        name: read_table(spark, tables_dir, name).select(*[c for c, _ in cols])
        for name, cols in STAR_TABLES.items()
    })


def read_published_star(spark: SparkSession, store_root: str, version: str | None = None) -> Star:
    """The newest (or given) star version published by a load into a table store.

    Loads publish a star only after it validated (primary keys unique) or,
    for merges, from rows already read once per FACT_SK, so its fact keys
    are known to be unique.
    """
    store = TableStore(spark, store_root)
    version = version or store.latest("fact_oee_daily")
    if version is None:
        raise FileNotFoundError(f"no published star under {store_root}")
    return Star(**{name: store.read(name, version) for name in STAR_ORDER}, fact_keys_unique=True)
