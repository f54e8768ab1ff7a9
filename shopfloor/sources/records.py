"""Reading landed production records.

Landed records arrive as weekly exports, one file per plant and week, and are
kept as text exactly as exported. Three columns added at landing --
``Source_File``, ``Row_In_File`` and ``Received_At`` -- identify each line and
give the file order. A file landed twice yields exact copies of its lines;
those count once.

``scan_shift_records`` returns R: one typed row per landed line, with null
tokens read as null, a strictly parsed ``record_date`` and a gap-free
``file_order``. Jobs that only compare order (first or latest version) use
``typed_records`` and compare ``FILE_ORDER_COLUMNS`` directly, which needs
no global numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.dates import strict_date
from shopfloor.functions.text import null_if_token, sql_null_if_token
from shopfloor.operators.numbering import number_rows
from shopfloor.runtime import shuffle_partitions, tasks_for
from shopfloor.schema import (
    EXPORT_FIELDS, FILE_ORDER_COLUMNS, LANDING_FIELDS, LINE_KEY, RECORD_COLUMNS,
)

TEXT_EXPORT_COLUMNS = [n for n, t in EXPORT_FIELDS if isinstance(t, T.StringType)]


def bind_by_name(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select the named columns in a fixed order and type, wherever they sit in the input.

    A missing column is an error; extra columns are ignored. Casts run in
    ANSI mode, so a measure that is not an integer fails the read.
    """
    missing = [n for n, _ in fields if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns: {missing}")
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed records stored as Parquet, columns bound by name."""
    return bind_by_name(spark.read.parquet(path), EXPORT_FIELDS + LANDING_FIELDS)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per landed line (Source_File, Row_In_File); copies are identical.

    Keyed on the line, so a job that reads few columns shuffles only those.
    A job that keeps every column is better served by a plain ``distinct``,
    which Spark runs as a hash aggregate.
    """
    return raw.repartition(tasks_for(raw), *LINE_KEY).dropDuplicates(LINE_KEY)


def null_tokens_to_null(df: DataFrame, columns: list[str] = TEXT_EXPORT_COLUMNS) -> DataFrame:
    """Replace text equal to a null token by null in the given columns."""
    return df.select(*[null_if_token(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def typed_records(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """R without file_order: distinct lines, null tokens as null, ``record_date`` parsed strictly.

    ``distinct=False`` leaves copies of landed lines in place, for a caller
    that removes them in a later shuffle of its own.
    """
    keep = [c for c in RECORD_COLUMNS if c not in ("file_order", "record_date")]
    lines = raw.select(*keep)
    if distinct:
        lines = distinct_lines(lines)
    cleaned = null_tokens_to_null(lines, [c for c in TEXT_EXPORT_COLUMNS if c in keep])
    return cleaned.withColumn("record_date", strict_date("Date")).select(
        *[c for c in RECORD_COLUMNS if c != "file_order"]
    )


def with_file_order(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``file_order``, the 1-based rank by (Received_At, Source_File, Row_In_File).

    Copies of a landed line are identical, landing time included, so any
    copies still in ``records`` are dropped by the same range shuffle. Columns
    that ``records`` lacks are left out.
    """
    partitions = partitions or max(shuffle_partitions(records.sparkSession), tasks_for(records))
    return number_rows(records, FILE_ORDER_COLUMNS, "file_order", partitions, distinct=True).select(
        *[c for c in RECORD_COLUMNS if c == "file_order" or c in records.columns]
    )


def scan_shift_records(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """R: typed landed records with file order, one row per landed line (one shuffle)."""
    return with_file_order(typed_records(read_landed(spark, path), distinct=False), partitions)


# Reference SQL (DuckDB) for R, over a view named shift_records.
_TEXT = {"Date", "Machine_ID", "Machine_Name", "Machine_Type", "Shift", "Downtime_Reason", "Plant"}
RECORDS_SQL = (
    "lines AS (SELECT DISTINCT ON (Source_File, Row_In_File) * FROM shift_records),\n"
    "r0 AS (SELECT Source_File, Row_In_File, Received_At, "
    + ", ".join(
        (sql_null_if_token(c) + f" AS {c}") if c in _TEXT else c
        for c in RECORD_COLUMNS if c not in ("Source_File", "Row_In_File", "Received_At", "file_order", "record_date")
    )
    + " FROM lines),\n"
    "r AS (SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(Date AS DATE) END AS record_date, "
    "ROW_NUMBER() OVER (ORDER BY Received_At, Source_File, Row_In_File) AS file_order FROM r0)\n"
)

SCAN_SHIFT_RECORDS_SQL = "WITH " + RECORDS_SQL + "SELECT " + ", ".join(RECORD_COLUMNS) + " FROM r"
