"""What moves OEE: handovers after breakdowns, controllable downtime, and the factors behind monthly changes.

Each job first sums the additive measures once per machine and shift, machine,
or machine and month. Everything after that works on those small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import measures as M
from shopfloor.operators.wide import OEE_SQL, OEE_SUMS_SQL, WIDE_ROWS_SQL
from shopfloor.schema import UNPLANNED_CATEGORY


def shift_handover_effect(wide: DataFrame) -> DataFrame:
    """Per machine type: OEE of the first shift after a breakdown shift against that of all others.

    A machine's shifts follow each other by date and shift, whatever time lies
    between them. Rows that repeat a business key belong to the same shift.
    """
    shifts = wide.groupBy("MACHINE_TYPE", "MACHINE_SK", "DATE_KEY", "SHIFT_SK").agg(
        F.bool_or(F.col("REASON_CATEGORY") == UNPLANNED_CATEGORY).alias("breakdown"), *M.oee_sums()
    )
    # One machine has at most as many shifts as the calendar, so its window stays small.
    by_machine = Window.partitionBy("MACHINE_SK").orderBy("DATE_KEY", "SHIFT_SK")
    after = F.coalesce(F.lag("breakdown").over(by_machine), F.lit(False))
    kinds = shifts.withColumn("after", after).groupBy("MACHINE_TYPE", "after").agg(
        F.count(F.lit(1)).alias("shifts"), *M.summed_again()
    ).withColumn("oee_pct", M.oee_pct())
    follows = F.col("after")

    def count(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("shifts"))), F.lit(0).cast("bigint"))

    return (
        kinds.groupBy("MACHINE_TYPE")
        .agg(
            count(follows).alias("after_shifts"), count(~follows).alias("other_shifts"),
            F.max(F.when(follows, F.col("oee_pct"))).alias("after_oee_pct"),
            F.max(F.when(~follows, F.col("oee_pct"))).alias("other_oee_pct"),
        )
        .withColumn("diff_pts", F.col("after_oee_pct") - F.col("other_oee_pct"))
    )


def controllable_downtime_potential(wide: DataFrame) -> DataFrame:
    """Per machine: the OEE it would reach if the downtime its own teams control had been run time.

    Performance and quality are taken as they are. A machine that made nothing
    has neither, so its potential is null.
    """
    minutes = F.col("DOWNTIME_MIN").cast("bigint")
    controllable = F.coalesce("CONTROLLABLE", F.lit(False))
    zero = F.lit(0).cast("bigint")
    machines = wide.groupBy("MACHINE_SK").agg(
        F.min("MACHINE_NAME").alias("MACHINE_NAME"),
        F.sum(F.when(controllable, minutes).otherwise(zero)).alias("own"),
        F.sum(F.when(controllable, zero).otherwise(minutes)).alias("other"),
        *M.oee_sums(),
    )
    reached = M.ratio(F.col("sum_run") + F.col("own"), "sum_planned")
    return machines.select(
        "MACHINE_SK", "MACHINE_NAME",
        (F.col("own") / F.lit(60.0)).alias("controllable_hours"), (F.col("other") / F.lit(60.0)).alias("other_hours"),
        M.oee_pct().alias("oee_pct"),
        (F.lit(100.0) * reached * M.performance() * M.quality()).alias("potential_oee_pct"),
    ).withColumn("gain_pts", F.col("potential_oee_pct") - F.col("oee_pct"))


def _share(old: str, x: str, y: str) -> Column:
    """Effect of one factor's change, averaged over all orders in which the three factors can move.

    ``old`` names the factor that moves; x and y are the two others.
    """
    a0, a1 = F.col(f"{old}_old"), F.col(old)
    x0, x1, y0, y1 = F.col(f"{x}_old"), F.col(x), F.col(f"{y}_old"), F.col(y)
    return F.lit(100.0) * (a1 - a0) * ((x0 * y0 + x1 * y1) / F.lit(3.0) + (x0 * y1 + x1 * y0) / F.lit(6.0))


def oee_change_drivers(wide: DataFrame) -> DataFrame:
    """Each machine's monthly OEE change, split into the points that came from each factor.

    The previous month is the machine's last one with rows, across gaps. The
    three parts add up to the change; they are null when a factor is null in
    either month.
    """
    months = wide.groupBy("MACHINE_SK", "YEAR_NUM", "MONTH_NUM").agg(
        F.min("MACHINE_NAME").alias("MACHINE_NAME"), *M.oee_sums()
    )
    months = months.select(
        "MACHINE_SK", "MACHINE_NAME", "YEAR_NUM", "MONTH_NUM", M.oee_pct().alias("oee_pct"),
        M.availability().alias("a"), M.performance().alias("p"), M.quality().alias("q"),
    )
    by_month = Window.partitionBy("MACHINE_SK").orderBy("YEAR_NUM", "MONTH_NUM")
    for factor in ("a", "p", "q"):
        months = months.withColumn(f"{factor}_old", F.lag(factor).over(by_month))
    months = months.withColumn("prev_oee_pct", F.lag("oee_pct").over(by_month))
    return months.select(
        "MACHINE_SK", "MACHINE_NAME", "YEAR_NUM", "MONTH_NUM", "oee_pct", "prev_oee_pct",
        (F.col("oee_pct") - F.col("prev_oee_pct")).alias("change_pts"),
        _share("a", "p", "q").alias("availability_pts"), _share("p", "a", "q").alias("performance_pts"),
        _share("q", "a", "p").alias("quality_pts"),
    )


# Reference SQL (DuckDB).
SHIFT_HANDOVER_EFFECT_SQL = "WITH " + WIDE_ROWS_SQL + f""",
slots AS (SELECT MACHINE_SK, DATE_KEY, SHIFT_SK, BOOL_OR(REASON_CATEGORY = 'Unplanned') AS bad FROM w GROUP BY ALL),
marked AS (SELECT *, COALESCE(LAG(bad) OVER (PARTITION BY MACHINE_SK ORDER BY DATE_KEY, SHIFT_SK), FALSE) AS follows FROM slots),
x AS (SELECT w.*, marked.follows FROM w JOIN marked USING (MACHINE_SK, DATE_KEY, SHIFT_SK)),
g AS (SELECT MACHINE_TYPE, follows, COUNT(DISTINCT (MACHINE_SK, DATE_KEY, SHIFT_SK)) AS n, {OEE_SUMS_SQL}
      FROM x GROUP BY MACHINE_TYPE, follows),
o AS (SELECT MACHINE_TYPE, follows, n, {OEE_SQL} AS oee FROM g)
SELECT MACHINE_TYPE, CAST(COALESCE(SUM(n) FILTER (WHERE follows), 0) AS BIGINT) AS after_shifts,
       CAST(COALESCE(SUM(n) FILTER (WHERE NOT follows), 0) AS BIGINT) AS other_shifts,
       MAX(oee) FILTER (WHERE follows) AS after_oee_pct, MAX(oee) FILTER (WHERE NOT follows) AS other_oee_pct,
       MAX(oee) FILTER (WHERE follows) - MAX(oee) FILTER (WHERE NOT follows) AS diff_pts
FROM o GROUP BY MACHINE_TYPE
"""

_FACTORS_SQL = """
  CAST(sum_run AS DOUBLE) / NULLIF(sum_planned, 0) AS a,
  CAST(sum_perf_num AS DOUBLE) / NULLIF(sum_perf_den, 0) AS p, CAST(sum_good AS DOUBLE) / NULLIF(sum_actual, 0) AS q
"""

CONTROLLABLE_DOWNTIME_POTENTIAL_SQL = "WITH " + WIDE_ROWS_SQL + f""",
g AS (SELECT MACHINE_SK, MIN(MACHINE_NAME) AS MACHINE_NAME, {OEE_SUMS_SQL},
             CAST(COALESCE(SUM(DOWNTIME_MIN) FILTER (WHERE CONTROLLABLE), 0) AS BIGINT) AS own FROM w GROUP BY MACHINE_SK),
f AS (SELECT *, {OEE_SQL} AS oee_pct, {_FACTORS_SQL} FROM g)
SELECT MACHINE_SK, MACHINE_NAME, own / 60.0::DOUBLE AS controllable_hours,
       (sum_downtime - own) / 60.0::DOUBLE AS other_hours, oee_pct,
       100.0 * (CAST(sum_run + own AS DOUBLE) / NULLIF(sum_planned, 0)) * p * q AS potential_oee_pct,
       100.0 * (CAST(sum_run + own AS DOUBLE) / NULLIF(sum_planned, 0)) * p * q - oee_pct AS gain_pts
FROM f
"""

# The parts are written out as the mean over the six orders, unlike the job's closed form.
OEE_CHANGE_DRIVERS_SQL = "WITH " + WIDE_ROWS_SQL + f""",
g AS (SELECT MACHINE_SK, MIN(MACHINE_NAME) AS MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SUMS_SQL}
      FROM w GROUP BY MACHINE_SK, YEAR_NUM, MONTH_NUM),
f AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SQL} AS oee_pct, {_FACTORS_SQL} FROM g),
l AS (SELECT *, LAG(oee_pct) OVER k AS prev_oee_pct, LAG(a) OVER k AS b, LAG(p) OVER k AS r, LAG(q) OVER k AS s
      FROM f WINDOW k AS (PARTITION BY MACHINE_SK ORDER BY YEAR_NUM, MONTH_NUM))
SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, oee_pct, prev_oee_pct, oee_pct - prev_oee_pct AS change_pts,
       100.0 * (a - b) * (r * s + r * s + p * s + r * q + p * q + p * q) / 6.0 AS availability_pts,
       100.0 * (p - r) * (b * s + b * s + a * s + b * q + a * q + a * q) / 6.0 AS performance_pts,
       100.0 * (q - s) * (b * r + b * r + a * r + b * p + a * p + a * p) / 6.0 AS quality_pts
FROM l
"""
