"""Profiling of landed records: advisory checks that never change or reject data.

Each check is an aggregate over the landed lines. Counts that depend on how
many times a line was landed (rows, nulls, ranges) use distinct lines; checks
that copies cannot change (date range, distinct values) read the lines as
landed and skip the de-duplication shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.text import null_if_token, sql_null_if_token
from shopfloor.runtime import tasks_for
from shopfloor.schema import (
    BUSINESS_KEY, DEFAULT_BOUNDS, EXPORT_COLUMNS, LINE_KEY, NO_DOWNTIME,
)
from shopfloor.sources.records import RECORDS_SQL, distinct_lines

CARDINALITY_COLUMNS = ["Machine_ID", "Shift", "Downtime_Reason"]
DISTINCT_VALUE_COLUMNS = ["Shift", "Downtime_Reason"]
TEXT_COLUMNS = {"Date", "Machine_ID", "Machine_Name", "Machine_Type", "Shift", "Downtime_Reason",
                "Month", "Weekday", "Plant", "Operator_Note"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_shape(records: DataFrame, column_count: int = len(EXPORT_COLUMNS)) -> DataFrame:
    """Rows of R and the number of export columns."""
    return records.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(column_count).cast("int").alias("column_count")
    )


def _is_missing(name: str) -> Column:
    c = F.col(name)
    return null_if_token(c).isNull() if name in TEXT_COLUMNS else c.isNull()


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Null count per export column after null tokens, one row per column plus ALL.

    Only the line key and one integer crossing the de-duplication shuffle:
    bit i is set when export column i is missing, so the free-text notes and
    sixteen other columns never travel.
    """
    mask = reduce(
        lambda a, b: a + b,
        [F.when(_is_missing(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(EXPORT_COLUMNS)],
    )
    lines = distinct_lines(raw.select(*LINE_KEY, mask.alias("_missing")))
    sums = lines.agg(*[
        F.count_if(F.col("_missing").bitwiseAND(F.lit(1 << i)) != 0).cast("bigint").alias(c)
        for i, c in enumerate(EXPORT_COLUMNS)
    ])
    per_column = sums.unpivot([], EXPORT_COLUMNS, "column_name", "null_count")
    total = sums.select(
        F.lit("ALL").alias("column_name"),
        reduce(lambda a, b: a + b, [F.col(c) for c in EXPORT_COLUMNS]).alias("null_count"),
    )
    return per_column.unionByName(total)


def profile_duplicates(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Surplus rows on the business key (Date text, Machine_ID, Shift); nulls are equal.

    ``partitions`` spares counting the rows first, where their number is known.
    """
    keys = records.select(*BUSINESS_KEY).repartition(partitions or tasks_for(records), *BUSINESS_KEY)
    versions = keys.groupBy(*BUSINESS_KEY).agg(F.count(F.lit(1)).alias("n"))
    return versions.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0).cast("bigint")).alias("duplicate_rows"))


def profile_date_range(records: DataFrame) -> DataFrame:
    """First and last Date compared as text, badly formatted dates included."""
    return records.agg(F.min("Date").alias("min_date"), F.max("Date").alias("max_date"))


def profile_cardinality(records: DataFrame, columns: list[str] = CARDINALITY_COLUMNS) -> DataFrame:
    """Exact distinct non-null values of machines, shifts and reasons, compared byte for byte."""
    parts = [
        records.agg(F.count_distinct(c).cast("bigint").alias("distinct_count"))
        .select(F.lit(c).alias("column_name"), "distinct_count")
        for c in columns
    ]
    return _union(parts)


def profile_distinct_values(records: DataFrame, columns: list[str] = DISTINCT_VALUE_COLUMNS) -> DataFrame:
    """Each distinct value (null included) with the file order of its first row and its row count."""
    long = records.select(
        "file_order",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
        ])).alias("_cv"),
    )
    return long.groupBy(F.col("_cv.column_name").alias("column_name"), F.col("_cv.value").alias("value")).agg(
        F.min("file_order").alias("first_seen"), F.count(F.lit(1)).alias("rows")
    )


def _outside(bounds: dict[str, tuple[int, int]]) -> dict[str, Column]:
    return {c: (F.col(c) < lo) | (F.col(c) > hi) for c, (lo, hi) in bounds.items()}


def out_of_range(records: DataFrame, bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """The records with a value outside its bounds.

    Copies of a line are identical, so only these have to be told from their
    copies before ``profile_ranges`` counts them.
    """
    return records.where(reduce(lambda a, b: a | b, _outside(bounds or DEFAULT_BOUNDS).values()))


def profile_ranges(records: DataFrame, bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Values outside inclusive bounds per column; nulls pass."""
    bounds = bounds or DEFAULT_BOUNDS
    aggs = [F.count_if(outside).cast("bigint").alias(c) for c, outside in _outside(bounds).items()]
    counts = records.agg(*aggs).unpivot([], list(bounds), "column_name", "violations")
    spark = records.sparkSession
    limits = spark.createDataFrame(
        [(c, lo, hi) for c, (lo, hi) in bounds.items()], "column_name string, low int, high int"
    )
    return limits.join(F.broadcast(counts), "column_name").select(
        "column_name", "low", "high", "violations", (F.col("violations") == 0).alias("ok")
    )


def profile_no_downtime(records: DataFrame) -> DataFrame:
    """No Downtime rows, and those among them that still report downtime minutes."""
    nd = F.col("Downtime_Reason") == NO_DOWNTIME
    return records.agg(
        F.count_if(nd).cast("bigint").alias("no_downtime_rows"),
        F.count_if(nd & F.col("Downtime_Min").isNotNull() & (F.col("Downtime_Min") != 0))
        .cast("bigint").alias("contradicting_rows"),
    )


def _as_text(c: Column) -> Column:
    return c.cast("string")


def profile_report(raw: DataFrame, records: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Every profiling check as rows (check, column_name, value as text).

    ``raw`` is the landed lines as read (for null counts over every export
    column); ``records`` is R with file order. The scalar checks over R are
    fused into one aggregate. Distinct counts are aggregates of their own:
    together, each row would be grouped once for every one of them.
    """
    bounds = bounds or DEFAULT_BOUNDS
    nd = F.col("Downtime_Reason") == NO_DOWNTIME
    checks = [
        ("rows", "", F.count(F.lit(1))),
        ("columns", "", F.lit(len(EXPORT_COLUMNS))),
        ("date_min", "Date", F.min("Date")),
        ("date_max", "Date", F.max("Date")),
        *[("range_violations", c, F.count_if((F.col(c) < lo) | (F.col(c) > hi))) for c, (lo, hi) in bounds.items()],
        ("no_downtime", "Downtime_Reason", F.count_if(nd)),
        ("no_downtime_contradictions", "Downtime_Reason",
         F.count_if(nd & F.col("Downtime_Min").isNotNull() & (F.col("Downtime_Min") != 0))),
    ]
    one = records.agg(*[_as_text(expr).alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
    scalar = one.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name"), F.col(f"v{i}").alias("value"))
        for i, (check, col, _) in enumerate(checks)
    ])))
    nulls = profile_nulls(raw).select(
        F.lit("nulls").alias("check"), "column_name", _as_text(F.col("null_count")).alias("value")
    )
    duplicates = profile_duplicates(records).select(
        F.lit("duplicates").alias("check"), F.lit("").alias("column_name"), _as_text(F.col("duplicate_rows")).alias("value")
    )
    distinct = profile_cardinality(records).select(
        F.lit("distinct").alias("check"), "column_name", _as_text(F.col("distinct_count")).alias("value")
    )
    values = profile_distinct_values(records).select(F.lit("distinct_value").alias("check"), "column_name", "value")
    return _union([scalar, duplicates, distinct, nulls, values])


# Reference SQL (DuckDB) over the view shift_records.
PROFILE_SHAPE_SQL = "WITH " + RECORDS_SQL + f"SELECT COUNT(*) AS row_count, {len(EXPORT_COLUMNS)} AS column_count FROM r"


def _profile_nulls_sql() -> str:
    def missing(c):
        return f"({sql_null_if_token(c)}) IS NULL" if c in TEXT_COLUMNS else f"{c} IS NULL"

    per = "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {missing(c)}) AS null_count FROM lines"
        for c in EXPORT_COLUMNS
    )
    return ("WITH lines AS (SELECT DISTINCT ON (Source_File, Row_In_File) * FROM shift_records), n AS (" + per
            + ")\nSELECT * FROM n UNION ALL SELECT 'ALL', SUM(null_count) FROM n")


PROFILE_NULLS_SQL = _profile_nulls_sql()

PROFILE_DUPLICATES_SQL = "WITH " + RECORDS_SQL + """
SELECT COUNT(*) - COUNT(DISTINCT (Date, Machine_ID, Shift)) AS duplicate_rows FROM r
"""

PROFILE_DATE_RANGE_SQL = "WITH " + RECORDS_SQL + "SELECT MIN(Date) AS min_date, MAX(Date) AS max_date FROM r"

PROFILE_CARDINALITY_SQL = "WITH " + RECORDS_SQL + """
SELECT 'Machine_ID' AS column_name, COUNT(DISTINCT Machine_ID) AS distinct_count FROM r
UNION ALL SELECT 'Shift', COUNT(DISTINCT Shift) FROM r
UNION ALL SELECT 'Downtime_Reason', COUNT(DISTINCT Downtime_Reason) FROM r
"""

PROFILE_DISTINCT_VALUES_SQL = "WITH " + RECORDS_SQL + """
SELECT 'Shift' AS column_name, Shift AS value, MIN(file_order) AS first_seen, COUNT(*) AS rows FROM r GROUP BY Shift
UNION ALL
SELECT 'Downtime_Reason', Downtime_Reason, MIN(file_order), COUNT(*) FROM r GROUP BY Downtime_Reason
"""

PROFILE_RANGES_SQL = "WITH " + RECORDS_SQL + "SELECT column_name, low, high, violations, violations = 0 AS ok FROM (\n" + (
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {lo} AS low, {hi} AS high, "
        f"COUNT(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS violations FROM r"
        for c, (lo, hi) in DEFAULT_BOUNDS.items()
    )
) + ")"

PROFILE_NO_DOWNTIME_SQL = "WITH " + RECORDS_SQL + """
SELECT COUNT(*) FILTER (WHERE Downtime_Reason = 'No Downtime') AS no_downtime_rows,
       COUNT(*) FILTER (WHERE Downtime_Reason = 'No Downtime' AND Downtime_Min IS NOT NULL AND Downtime_Min <> 0)
         AS contradicting_rows
FROM r
"""

PROFILE_REPORT_SQL = f"""
SELECT 'rows' AS "check", '' AS column_name, CAST(row_count AS VARCHAR) AS value FROM ({PROFILE_SHAPE_SQL})
UNION ALL SELECT 'columns', '', CAST(column_count AS VARCHAR) FROM ({PROFILE_SHAPE_SQL})
UNION ALL SELECT 'nulls', column_name, CAST(null_count AS VARCHAR) FROM ({PROFILE_NULLS_SQL})
UNION ALL SELECT 'duplicates', '', CAST(duplicate_rows AS VARCHAR) FROM ({PROFILE_DUPLICATES_SQL})
UNION ALL SELECT 'date_min', 'Date', min_date FROM ({PROFILE_DATE_RANGE_SQL})
UNION ALL SELECT 'date_max', 'Date', max_date FROM ({PROFILE_DATE_RANGE_SQL})
UNION ALL SELECT 'distinct', column_name, CAST(distinct_count AS VARCHAR) FROM ({PROFILE_CARDINALITY_SQL})
UNION ALL SELECT 'distinct_value', column_name, value FROM ({PROFILE_DISTINCT_VALUES_SQL})
UNION ALL SELECT 'range_violations', column_name, CAST(violations AS VARCHAR) FROM ({PROFILE_RANGES_SQL})
UNION ALL SELECT 'no_downtime', 'Downtime_Reason', CAST(no_downtime_rows AS VARCHAR) FROM ({PROFILE_NO_DOWNTIME_SQL})
UNION ALL SELECT 'no_downtime_contradictions', 'Downtime_Reason', CAST(contradicting_rows AS VARCHAR)
  FROM ({PROFILE_NO_DOWNTIME_SQL})
"""


APPROX_CARDINALITY_COLUMNS = ["Machine_ID", "Machine_Name", "Date", "Plant", "Source_File"]


def approx_profile_cardinality(records: DataFrame, columns: list[str] = APPROX_CARDINALITY_COLUMNS,
                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column from HyperLogLog++ sketches.

    Sketches merge across tasks, so one pass with no de-duplication shuffle
    is enough, and copies of a line cannot change the estimate. With the
    default 1% relative standard deviation, 5% is five standard deviations.
    """
    one = records.agg(*[F.approx_count_distinct(c, rsd).alias(f"v{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").cast("double").alias("estimated_distinct"))
        for i, c in enumerate(columns)
    ])
    return one.select(F.inline(rows))
