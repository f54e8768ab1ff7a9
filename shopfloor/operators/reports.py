"""Dashboard datasets: the table behind each visual and each headline finding.

Like the analytical queries, each takes the reporting rows (``wide_rows``),
aggregates additive sums once and projects ratios. Global totals are taken
from the already aggregated rows, never by a second pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import measures as M
from shopfloor.operators.analytics import MACHINE, MONTH, grouped_sums
from shopfloor.operators.numbering import number_rows
from shopfloor.operators.wide import (
    AVAILABILITY_SQL, DEFECT_RATE_SQL, DOWNTIME_HOURS_SQL, OEE_SQL, OEE_SUMS_SQL,
    PERFORMANCE_SQL, QUALITY_SQL, UNPLANNED_SQL, WIDE_ROWS_SQL, slice_machines,
)
from shopfloor.schema import REASONS


def plant_kpis(wide: DataFrame) -> DataFrame:
    """Plant OEE, availability, performance and quality over every reporting row."""
    return wide.agg(F.count(F.lit(1)).alias("rows"), *M.oee_sums()).select(
        "rows",
        M.oee_pct().alias("oee_pct"),
        M.availability_pct().alias("availability_pct"),
        M.performance_pct().alias("performance_pct"),
        M.quality_pct().alias("quality_pct"),
    )


PLANT_KPIS_SQL = f"""
WITH {WIDE_ROWS_SQL}, g AS (SELECT COUNT(*) AS rows, {OEE_SUMS_SQL} FROM w)
SELECT rows, {OEE_SQL} AS oee_pct, {AVAILABILITY_SQL} AS availability_pct,
       {PERFORMANCE_SQL} AS performance_pct, {QUALITY_SQL} AS quality_pct FROM g
"""


def machine_ranking(wide: DataFrame) -> DataFrame:
    """Machines ordered by OEE (best first, nulls last, ties by key) with a traffic-light band.

    The machine count grows with the plant, so positions come from the
    distributed gap-free numbering rather than a single-task window.
    """
    machines = (
        grouped_sums(wide, MACHINE)
        .select(*MACHINE, M.oee_pct().alias("oee_pct"))
        .withColumn("band", M.oee_band("oee_pct"))
        .withColumn("_no_value", F.col("oee_pct").isNull())
        .withColumn("_neg_oee", -F.col("oee_pct"))
    )
    ranked = number_rows(machines, ["_no_value", "_neg_oee", "MACHINE_SK"], "position")
    return ranked.select(*MACHINE, "oee_pct", "band", F.col("position").cast("int"))


MACHINE_RANKING_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_SK, MACHINE_NAME),
m AS (SELECT MACHINE_SK, MACHINE_NAME, {OEE_SQL} AS oee_pct FROM g)
SELECT MACHINE_SK, MACHINE_NAME, oee_pct,
       CASE WHEN oee_pct < 60 THEN 'Red' WHEN oee_pct <= 75 THEN 'Yellow' WHEN oee_pct > 75 THEN 'Green' END AS band,
       CAST(ROW_NUMBER() OVER (ORDER BY oee_pct DESC NULLS LAST, MACHINE_SK) AS INTEGER) AS position
FROM m
"""


def _stops(wide: DataFrame) -> DataFrame:
    """Rows with a downtime reason (No Downtime rows are left out, even with minutes)."""
    return wide.where(F.col("REASON_SK") != 0)


def downtime_reason_share(wide: DataFrame) -> DataFrame:
    """Each reason's share of the downtime minutes of all stop rows."""
    by_reason = _stops(wide).groupBy("REASON_SK", "REASON_NAME", "REASON_CATEGORY").agg(
        F.sum(F.col("DOWNTIME_MIN").cast("bigint")).alias("downtime_min")
    )
    total = F.sum("downtime_min").over(Window.partitionBy())
    return by_reason.withColumn("share_pct", F.lit(100.0) * M.ratio(F.col("downtime_min"), total))


DOWNTIME_REASON_SHARE_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT REASON_SK, REASON_NAME, REASON_CATEGORY, CAST(SUM(DOWNTIME_MIN) AS BIGINT) AS downtime_min
      FROM w WHERE REASON_SK <> 0 GROUP BY REASON_SK, REASON_NAME, REASON_CATEGORY)
SELECT *, 100.0 * (CAST(downtime_min AS DOUBLE) / CAST(NULLIF(SUM(downtime_min) OVER (), 0) AS DOUBLE)) AS share_pct
FROM g
"""


def monthly_oee_trend(wide: DataFrame, target: float = 85.0) -> DataFrame:
    """Plant OEE per month against the world-class line."""
    return (
        grouped_sums(wide, MONTH)
        .select(*MONTH, M.oee_pct().alias("oee_pct"))
        .withColumn("target_pct", F.lit(float(target)))
        .withColumn("gap_pts", M.benchmark_gap("oee_pct", target))
    )


MONTHLY_OEE_TREND_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT YEAR_NUM, MONTH_NUM, {OEE_SUMS_SQL} FROM w GROUP BY YEAR_NUM, MONTH_NUM),
m AS (SELECT YEAR_NUM, MONTH_NUM, {OEE_SQL} AS oee_pct FROM g)
SELECT YEAR_NUM, MONTH_NUM, oee_pct, 85.0 AS target_pct, 85.0 - oee_pct AS gap_pts FROM m
"""


def machine_components(wide: DataFrame, machines: list[str] | None = None) -> DataFrame:
    """Availability, performance, quality and OEE of the machines chosen in a slicer."""
    return grouped_sums(slice_machines(wide, machines), MACHINE).select(
        *MACHINE,
        M.availability_pct().alias("availability_pct"),
        M.performance_pct().alias("performance_pct"),
        M.quality_pct().alias("quality_pct"),
        M.oee_pct().alias("oee_pct"),
    )


MACHINE_COMPONENTS_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_SK, MACHINE_NAME)
SELECT MACHINE_SK, MACHINE_NAME, {AVAILABILITY_SQL} AS availability_pct, {PERFORMANCE_SQL} AS performance_pct,
       {QUALITY_SQL} AS quality_pct, {OEE_SQL} AS oee_pct FROM g
"""


def machine_shift_oee(wide: DataFrame, machines: list[str] | None = None) -> DataFrame:
    """OEE by shift over the chosen machines taken together."""
    return grouped_sums(slice_machines(wide, machines), ["SHIFT_SK", "SHIFT_NAME"]).select(
        "SHIFT_SK", "SHIFT_NAME", "rows", M.oee_pct().alias("oee_pct")
    )


MACHINE_SHIFT_OEE_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT SHIFT_SK, SHIFT_NAME, COUNT(*) AS rows, {OEE_SUMS_SQL} FROM w GROUP BY SHIFT_SK, SHIFT_NAME)
SELECT SHIFT_SK, SHIFT_NAME, rows, {OEE_SQL} AS oee_pct FROM g
"""


def machine_downtime_reasons(wide: DataFrame, machines: list[str] | None = None) -> DataFrame:
    """Downtime hours by reason over the chosen machines taken together."""
    return (
        _stops(slice_machines(wide, machines))
        .groupBy("REASON_SK", "REASON_NAME")
        .agg(F.sum(F.col("DOWNTIME_MIN").cast("bigint")).alias("sum_downtime"))
        .select("REASON_SK", "REASON_NAME", M.downtime_hours().alias("downtime_hours"))
    )


MACHINE_DOWNTIME_REASONS_SQL = f"""
WITH {WIDE_ROWS_SQL}
SELECT REASON_SK, REASON_NAME, CAST(CAST(SUM(DOWNTIME_MIN) AS BIGINT) AS DOUBLE) / 60.0 AS downtime_hours
FROM w WHERE REASON_SK <> 0 GROUP BY REASON_SK, REASON_NAME
"""


def machine_monthly_trend(wide: DataFrame, machines: list[str] | None = None, target: float = 85.0) -> DataFrame:
    """Monthly OEE of each chosen machine against the world-class line."""
    return (
        grouped_sums(slice_machines(wide, machines), MACHINE + MONTH)
        .select(*MACHINE, *MONTH, M.oee_pct().alias("oee_pct"))
        .withColumn("gap_pts", M.benchmark_gap("oee_pct", target))
    )


MACHINE_MONTHLY_TREND_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SUMS_SQL} FROM w
      GROUP BY MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM),
m AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SQL} AS oee_pct FROM g)
SELECT *, 85.0 - oee_pct AS gap_pts FROM m
"""


def shift_oee(wide: DataFrame) -> DataFrame:
    """Plant OEE per shift."""
    return grouped_sums(wide, ["SHIFT_SK", "SHIFT_NAME"]).select(
        "SHIFT_SK", "SHIFT_NAME", M.oee_pct().alias("oee_pct")
    )


def shift_gap_kpis(wide: DataFrame) -> DataFrame:
    """Best-shift and worst-shift OEE and the gap; ties go to the smaller shift key."""
    valued = shift_oee(wide).where(F.col("oee_pct").isNotNull())
    best_key = F.struct(F.col("oee_pct"), -F.col("SHIFT_SK"))
    worst_key = F.struct(F.col("oee_pct"), F.col("SHIFT_SK"))
    return valued.agg(
        F.max_by("SHIFT_NAME", best_key).alias("best_shift"),
        F.max("oee_pct").alias("best_oee_pct"),
        F.min_by("SHIFT_NAME", worst_key).alias("worst_shift"),
        F.min("oee_pct").alias("worst_oee_pct"),
    ).withColumn("gap_pts", F.col("best_oee_pct") - F.col("worst_oee_pct"))


SHIFT_GAP_KPIS_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT SHIFT_SK, SHIFT_NAME, {OEE_SUMS_SQL} FROM w GROUP BY SHIFT_SK, SHIFT_NAME),
s AS (SELECT SHIFT_SK, SHIFT_NAME, {OEE_SQL} AS oee_pct FROM g),
v AS (SELECT * FROM s WHERE oee_pct IS NOT NULL)
SELECT (SELECT SHIFT_NAME FROM v ORDER BY oee_pct DESC, SHIFT_SK LIMIT 1) AS best_shift,
       (SELECT MAX(oee_pct) FROM v) AS best_oee_pct,
       (SELECT SHIFT_NAME FROM v ORDER BY oee_pct ASC, SHIFT_SK LIMIT 1) AS worst_shift,
       (SELECT MIN(oee_pct) FROM v) AS worst_oee_pct,
       (SELECT MAX(oee_pct) - MIN(oee_pct) FROM v) AS gap_pts
"""


def oee_by_machine_type(wide: DataFrame) -> DataFrame:
    """OEE per machine type, with its row and machine counts."""
    return (
        wide.groupBy("MACHINE_TYPE")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("MACHINE_SK").alias("machines"), *M.oee_sums())
        .select("MACHINE_TYPE", "rows", "machines", M.oee_pct().alias("oee_pct"))
    )


OEE_BY_MACHINE_TYPE_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_TYPE, COUNT(*) AS rows, COUNT(DISTINCT MACHINE_SK) AS machines, {OEE_SUMS_SQL}
      FROM w GROUP BY MACHINE_TYPE)
SELECT MACHINE_TYPE, rows, machines, {OEE_SQL} AS oee_pct FROM g
"""


def oee_by_weekday(wide: DataFrame) -> DataFrame:
    """OEE per weekday, Monday first."""
    return (
        wide.groupBy("WEEKDAY_NUM")
        .agg(F.min("WEEKDAY").alias("WEEKDAY"), F.count(F.lit(1)).alias("rows"), *M.oee_sums())
        .select("WEEKDAY_NUM", "WEEKDAY", "rows", M.oee_pct().alias("oee_pct"))
        .orderBy("WEEKDAY_NUM")
    )


OEE_BY_WEEKDAY_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT WEEKDAY_NUM, MIN(WEEKDAY) AS WEEKDAY, COUNT(*) AS rows, {OEE_SUMS_SQL} FROM w GROUP BY WEEKDAY_NUM)
SELECT WEEKDAY_NUM, WEEKDAY, rows, {OEE_SQL} AS oee_pct FROM g ORDER BY WEEKDAY_NUM
"""


def defect_rate_by_machine_type(wide: DataFrame) -> DataFrame:
    """Defect rate per machine type, from defective units as stored."""
    return grouped_sums(wide, ["MACHINE_TYPE"]).select(
        "MACHINE_TYPE",
        F.col("sum_actual").alias("actual_units"),
        F.col("sum_defective").alias("defective_units"),
        M.defect_rate_pct().alias("defect_rate_pct"),
    )


DEFECT_RATE_BY_MACHINE_TYPE_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_TYPE, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_TYPE)
SELECT MACHINE_TYPE, sum_actual AS actual_units, sum_defective AS defective_units,
       {DEFECT_RATE_SQL} AS defect_rate_pct FROM g
"""


def monthly_oee_by_shift(wide: DataFrame) -> DataFrame:
    """One monthly OEE series per shift; months or shifts without rows are absent."""
    return grouped_sums(wide, MONTH + ["SHIFT_NAME"]).select(*MONTH, "SHIFT_NAME", M.oee_pct().alias("oee_pct"))


MONTHLY_OEE_BY_SHIFT_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT YEAR_NUM, MONTH_NUM, SHIFT_NAME, {OEE_SUMS_SQL} FROM w GROUP BY YEAR_NUM, MONTH_NUM, SHIFT_NAME)
SELECT YEAR_NUM, MONTH_NUM, SHIFT_NAME, {OEE_SQL} AS oee_pct FROM g
"""


def downtime_kpis(wide: DataFrame) -> DataFrame:
    """Total downtime hours and the unplanned share, No Downtime rows included."""
    return wide.agg(*M.oee_sums()).select(
        M.downtime_hours().alias("total_downtime_hours"), M.unplanned_pct().alias("unplanned_pct")
    )


DOWNTIME_KPIS_SQL = f"""
WITH {WIDE_ROWS_SQL}, g AS (SELECT {OEE_SUMS_SQL} FROM w)
SELECT {DOWNTIME_HOURS_SQL} AS total_downtime_hours, {UNPLANNED_SQL} AS unplanned_pct FROM g
"""


def downtime_by_reason(wide: DataFrame) -> DataFrame:
    """Downtime hours per reason, largest first."""
    order = Window.orderBy(F.col("downtime_hours").desc(), F.col("REASON_SK").asc())
    return (
        _stops(wide)
        .groupBy("REASON_SK", "REASON_NAME")
        .agg(F.sum(F.col("DOWNTIME_MIN").cast("bigint")).alias("sum_downtime"))
        .select("REASON_SK", "REASON_NAME", M.downtime_hours().alias("downtime_hours"))
        .withColumn("position", F.row_number().over(order))
    )


DOWNTIME_BY_REASON_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT REASON_SK, REASON_NAME, CAST(CAST(SUM(DOWNTIME_MIN) AS BIGINT) AS DOUBLE) / 60.0 AS downtime_hours
      FROM w WHERE REASON_SK <> 0 GROUP BY REASON_SK, REASON_NAME)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY downtime_hours DESC, REASON_SK) AS INTEGER) AS position FROM g
"""


def monthly_downtime_peak(wide: DataFrame) -> DataFrame:
    """Monthly downtime with each year's peak month (ties all) flagged."""
    by_year = Window.partitionBy("YEAR_NUM")
    return (
        wide.groupBy(*MONTH)
        .agg(F.sum(F.col("DOWNTIME_MIN").cast("bigint")).alias("downtime_min"))
        .withColumn("downtime_hours", F.col("downtime_min").cast("double") / F.lit(60.0))
        .withColumn("is_peak", F.col("downtime_min") == F.max("downtime_min").over(by_year))
    )


MONTHLY_DOWNTIME_PEAK_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT YEAR_NUM, MONTH_NUM, CAST(SUM(DOWNTIME_MIN) AS BIGINT) AS downtime_min FROM w GROUP BY YEAR_NUM, MONTH_NUM)
SELECT YEAR_NUM, MONTH_NUM, downtime_min, CAST(downtime_min AS DOUBLE) / 60.0 AS downtime_hours,
       downtime_min = MAX(downtime_min) OVER (PARTITION BY YEAR_NUM) AS is_peak FROM g
"""

# Reason columns of the machine-by-reason matrix, keys 1 to 7 in order.
REASON_MATRIX_COLUMNS = [
    (key, name.lower().replace(" ", "_") + "_min") for key, name, _, _ in REASONS if key != 0
]


def machine_reason_breakdown(wide: DataFrame) -> DataFrame:
    """Machine-by-reason matrix of downtime minutes, one conditional sum per reason, 0 when absent."""
    zero = F.lit(0).cast("bigint")
    cells = [
        F.sum(F.when(F.col("REASON_SK") == key, F.col("DOWNTIME_MIN").cast("bigint")).otherwise(zero)).alias(name)
        for key, name in REASON_MATRIX_COLUMNS
    ]
    return wide.groupBy(*MACHINE).agg(*cells)


MACHINE_REASON_BREAKDOWN_SQL = f"""
WITH {WIDE_ROWS_SQL}
SELECT MACHINE_SK, MACHINE_NAME,
""" + ",\n".join(
    f"  CAST(SUM(CASE WHEN REASON_SK = {key} THEN DOWNTIME_MIN ELSE 0 END) AS BIGINT) AS {name}"
    for key, name in REASON_MATRIX_COLUMNS
) + "\nFROM w GROUP BY MACHINE_SK, MACHINE_NAME\n"


def machine_downtime_table(wide: DataFrame, critical: float = 40.0, high: float = 25.0) -> DataFrame:
    """Downtime hours and unplanned share per machine, with the severity bands."""
    return (
        grouped_sums(wide, MACHINE)
        .select(*MACHINE, M.downtime_hours().alias("downtime_hours"), M.unplanned_pct().alias("unplanned_pct"))
        .withColumn("severity", M.severity("unplanned_pct", critical, high))
    )


MACHINE_DOWNTIME_TABLE_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_SK, MACHINE_NAME)
SELECT MACHINE_SK, MACHINE_NAME, {DOWNTIME_HOURS_SQL} AS downtime_hours, {UNPLANNED_SQL} AS unplanned_pct,
       CASE WHEN {UNPLANNED_SQL} >= 40 THEN 'CRITICAL' WHEN {UNPLANNED_SQL} >= 25 THEN 'HIGH' ELSE 'MODERATE' END
         AS severity
FROM g
"""


def same_type_comparison(wide: DataFrame) -> DataFrame:
    """Each machine's downtime against the least-downtime machine of its type."""
    machines = grouped_sums(wide, ["MACHINE_SK", "MACHINE_TYPE", "MACHINE_NAME"]).select(
        "MACHINE_SK", "MACHINE_TYPE", "MACHINE_NAME",
        M.downtime_hours().alias("downtime_hours"), M.unplanned_pct().alias("unplanned_pct"),
    )
    # A few types hold all machines: their minima are partial aggregates, joined back, not windows of one task each.
    least = machines.groupBy(F.col("MACHINE_TYPE").alias("of_type")).agg(F.min("downtime_hours").alias("type_min_hours"))
    return (
        machines.join(least, F.col("MACHINE_TYPE").eqNullSafe(F.col("of_type")), "left").drop("of_type")
        .withColumn("times_type_min", F.try_divide(F.col("downtime_hours"), F.col("type_min_hours")))
    )


SAME_TYPE_COMPARISON_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_TYPE, MACHINE_NAME, {OEE_SUMS_SQL} FROM w
      GROUP BY MACHINE_SK, MACHINE_TYPE, MACHINE_NAME),
m AS (SELECT MACHINE_SK, MACHINE_TYPE, MACHINE_NAME, {DOWNTIME_HOURS_SQL} AS downtime_hours,
             {UNPLANNED_SQL} AS unplanned_pct FROM g),
t AS (SELECT *, MIN(downtime_hours) OVER (PARTITION BY MACHINE_TYPE) AS type_min_hours FROM m)
SELECT *, downtime_hours / NULLIF(type_min_hours, 0) AS times_type_min FROM t
"""


def _morning_night_gap(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Morning and Night OEE per group and their difference; every group with rows appears."""
    per_shift = grouped_sums(wide, keys + ["SHIFT_NAME"]).select(
        *keys, "SHIFT_NAME", M.oee_pct().alias("oee_pct")
    )
    return (
        per_shift.groupBy(*keys)
        .agg(
            F.max(F.when(F.col("SHIFT_NAME") == "Morning", F.col("oee_pct"))).alias("morning_oee_pct"),
            F.max(F.when(F.col("SHIFT_NAME") == "Night", F.col("oee_pct"))).alias("night_oee_pct"),
        )
        .withColumn("gap_pts", F.col("morning_oee_pct") - F.col("night_oee_pct"))
    )


def shift_gap_by_machine(wide: DataFrame) -> DataFrame:
    """Each machine's Morning minus Night OEE."""
    return _morning_night_gap(wide, MACHINE)


def shift_gap_by_month(wide: DataFrame) -> DataFrame:
    """The plant's Morning minus Night OEE per month."""
    return _morning_night_gap(wide, MONTH)


def _gap_sql(keys: str) -> str:
    return f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT {keys}, SHIFT_NAME, {OEE_SUMS_SQL} FROM w GROUP BY {keys}, SHIFT_NAME),
s AS (SELECT {keys}, SHIFT_NAME, {OEE_SQL} AS oee_pct FROM g),
p AS (SELECT {keys}, MAX(CASE WHEN SHIFT_NAME = 'Morning' THEN oee_pct END) AS morning_oee_pct,
             MAX(CASE WHEN SHIFT_NAME = 'Night' THEN oee_pct END) AS night_oee_pct FROM s GROUP BY {keys})
SELECT *, morning_oee_pct - night_oee_pct AS gap_pts FROM p
"""


SHIFT_GAP_BY_MACHINE_SQL = _gap_sql("MACHINE_SK, MACHINE_NAME")
SHIFT_GAP_BY_MONTH_SQL = _gap_sql("YEAR_NUM, MONTH_NUM")


def downtime_concentration(wide: DataFrame, k: int = 2) -> DataFrame:
    """The top k machines by downtime, each with its share of plant downtime and a running total.

    Machines are aggregated once; the plant total is the sum of the machine
    rows, and the top k are taken by a distributed top-k (each task keeps k).
    """
    machines = wide.groupBy(*MACHINE).agg(F.sum(F.col("DOWNTIME_MIN").cast("bigint")).alias("downtime_min"))
    total = machines.agg(F.sum("downtime_min").alias("total_min"))
    top = machines.orderBy(F.col("downtime_min").desc(), F.col("MACHINE_SK").asc()).limit(k)
    order = Window.orderBy(F.col("downtime_min").desc(), F.col("MACHINE_SK").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        top.crossJoin(F.broadcast(total))
        .withColumn("position", F.row_number().over(order))
        .withColumn("downtime_hours", F.col("downtime_min").cast("double") / F.lit(60.0))
        .withColumn("share_pct", F.lit(100.0) * M.ratio("downtime_min", "total_min"))
        .withColumn("cumulative_share_pct", F.sum("share_pct").over(running))
        .select("position", *MACHINE, "downtime_hours", "share_pct", "cumulative_share_pct")
    )


DOWNTIME_CONCENTRATION_SQL = f"""
WITH {WIDE_ROWS_SQL},
m AS (SELECT MACHINE_SK, MACHINE_NAME, CAST(SUM(DOWNTIME_MIN) AS BIGINT) AS downtime_min FROM w
      GROUP BY MACHINE_SK, MACHINE_NAME),
t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY downtime_min DESC, MACHINE_SK) AS position,
             100.0 * (CAST(downtime_min AS DOUBLE) / CAST(NULLIF(SUM(downtime_min) OVER (), 0) AS DOUBLE)) AS share_pct
      FROM m)
SELECT CAST(position AS INTEGER) AS position, MACHINE_SK, MACHINE_NAME, CAST(downtime_min AS DOUBLE) / 60.0 AS downtime_hours,
       share_pct, SUM(share_pct) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_share_pct
FROM t WHERE position <= 2
"""


def oee_spread_by_factor(wide: DataFrame) -> DataFrame:
    """How far OEE spreads across weekdays compared with across shifts.

    One pass over the rows with grouping sets (weekday, shift); always two
    rows, with nulls where no group has a value.
    """
    spark: SparkSession = wide.sparkSession
    per_group = (
        wide.groupingSets([["WEEKDAY_NUM"], ["SHIFT_NAME"]], "WEEKDAY_NUM", "SHIFT_NAME")
        .agg(F.grouping_id().alias("_gid"), *M.oee_sums())
        .select(
            F.when(F.col("_gid") == 1, F.lit("weekday")).otherwise(F.lit("shift")).alias("factor"),
            M.oee_pct().alias("oee_pct"),
        )
    )
    spread = per_group.groupBy("factor").agg(
        F.count("oee_pct").alias("groups"),
        F.max("oee_pct").alias("max_oee_pct"),
        F.min("oee_pct").alias("min_oee_pct"),
    )
    factors = spark.createDataFrame([("weekday",), ("shift",)], "factor string")
    return (
        factors.join(F.broadcast(spread), "factor", "left")
        .select(
            "factor",
            F.coalesce(F.col("groups"), F.lit(0).cast("bigint")).alias("groups"),
            "max_oee_pct", "min_oee_pct",
            (F.col("max_oee_pct") - F.col("min_oee_pct")).alias("spread_pts"),
        )
    )


OEE_SPREAD_BY_FACTOR_SQL = f"""
WITH {WIDE_ROWS_SQL},
wd AS (SELECT WEEKDAY_NUM, {OEE_SUMS_SQL} FROM w GROUP BY WEEKDAY_NUM),
sh AS (SELECT SHIFT_NAME, {OEE_SUMS_SQL} FROM w GROUP BY SHIFT_NAME),
v AS (SELECT 'weekday' AS factor, {OEE_SQL} AS oee_pct FROM wd
      UNION ALL SELECT 'shift' AS factor, {OEE_SQL} AS oee_pct FROM sh),
f AS (SELECT * FROM (VALUES ('weekday'), ('shift')) t(factor))
SELECT f.factor, COUNT(v.oee_pct) AS groups, MAX(v.oee_pct) AS max_oee_pct, MIN(v.oee_pct) AS min_oee_pct,
       MAX(v.oee_pct) - MIN(v.oee_pct) AS spread_pts
FROM f LEFT JOIN v ON f.factor = v.factor GROUP BY f.factor
"""
