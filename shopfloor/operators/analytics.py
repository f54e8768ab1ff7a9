"""Analytical queries over the reporting rows: scorecards, rolling trends, rankings, classes.

Each function takes the joined reporting rows (``wide_rows``) and returns a
small DataFrame. Aggregation is always a partial (map-side) hash aggregate
of additive sums followed by a projection of ratios; windows only ever see
aggregated rows (machine-months, months, machines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import measures as M
from shopfloor.operators.wide import (
    AVAILABILITY_SQL, DEFECT_RATE_SQL, DOWNTIME_HOURS_SQL, OEE_SQL, OEE_SUMS_SQL,
    PERFORMANCE_SQL, QUALITY_SQL, UNPLANNED_SQL, WIDE_ROWS_SQL,
)

MACHINE = ["MACHINE_SK", "MACHINE_NAME"]
MONTH = ["YEAR_NUM", "MONTH_NUM"]


def grouped_sums(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Row count and every additive sum per group."""
    return wide.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *M.oee_sums())


def machine_oee_scorecard(wide: DataFrame) -> DataFrame:
    """Every OEE measure per machine."""
    return grouped_sums(wide, MACHINE).select(
        *MACHINE, "rows",
        M.availability_pct().alias("availability_pct"),
        M.performance_pct().alias("performance_pct"),
        M.quality_pct().alias("quality_pct"),
        M.oee_pct().alias("oee_pct"),
        M.defect_rate_pct().alias("defect_rate_pct"),
        M.downtime_hours().alias("downtime_hours"),
        M.unplanned_pct().alias("unplanned_pct"),
    )


MACHINE_OEE_SCORECARD_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, COUNT(*) AS rows, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_SK, MACHINE_NAME)
SELECT MACHINE_SK, MACHINE_NAME, rows, {AVAILABILITY_SQL} AS availability_pct,
       {PERFORMANCE_SQL} AS performance_pct, {QUALITY_SQL} AS quality_pct, {OEE_SQL} AS oee_pct,
       {DEFECT_RATE_SQL} AS defect_rate_pct, {DOWNTIME_HOURS_SQL} AS downtime_hours,
       {UNPLANNED_SQL} AS unplanned_pct
FROM g
"""


def oee_mean_of_rows_by_machine(wide: DataFrame) -> DataFrame:
    """Per machine, the plain mean of per-row OEE values (null row values skipped).

    The sum runs in exact decimal arithmetic so that the mean does not depend
    on how rows are partitioned.
    """
    row_oee = M.row_oee_pct().cast("decimal(38,18)")
    return (
        wide.groupBy(*MACHINE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(row_oee).alias("valued_rows"),
            F.sum(row_oee).alias("_sum"),
        )
        .select(
            *MACHINE, "rows", "valued_rows",
            F.try_divide(F.col("_sum"), F.col("valued_rows")).cast("double").alias("mean_oee_pct"),
        )
    )


OEE_MEAN_OF_ROWS_BY_MACHINE_SQL = f"""
WITH {WIDE_ROWS_SQL},
r AS (
  SELECT MACHINE_SK, MACHINE_NAME,
    CASE WHEN PLANNED_TIME_MIN > 0 AND ACTUAL_OUTPUT = 0 THEN 0.0
         ELSE 100.0 * (CAST(RUN_TIME_MIN AS DOUBLE) / CAST(NULLIF(PLANNED_TIME_MIN, 0) AS DOUBLE))
              * (CAST(CAST(ACTUAL_OUTPUT AS BIGINT) * PLANNED_TIME_MIN AS DOUBLE)
                 / CAST(NULLIF(CAST(THEORETICAL_MAX_OUTPUT AS BIGINT) * RUN_TIME_MIN, 0) AS DOUBLE))
              * (CAST(GOOD_UNITS AS DOUBLE) / CAST(NULLIF(ACTUAL_OUTPUT, 0) AS DOUBLE)) END AS row_oee
  FROM w)
SELECT MACHINE_SK, MACHINE_NAME, COUNT(*) AS rows, COUNT(row_oee) AS valued_rows, AVG(row_oee) AS mean_oee_pct
FROM r GROUP BY MACHINE_SK, MACHINE_NAME
"""


def machine_monthly_oee(wide: DataFrame) -> DataFrame:
    """OEE per machine and month, unrounded."""
    return grouped_sums(wide, MACHINE + MONTH).select(*MACHINE, *MONTH, M.oee_pct().alias("oee_pct"))


def rolling_oee(wide: DataFrame, months: int = 3) -> DataFrame:
    """Each machine's monthly OEE with the mean over this and the previous ``months - 1`` rows."""
    w = Window.partitionBy("MACHINE_SK").orderBy(*MONTH).rowsBetween(-(months - 1), 0)
    return machine_monthly_oee(wide).withColumn("rolling_oee_pct", F.avg("oee_pct").over(w))


ROLLING_OEE_3M_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SUMS_SQL} FROM w
      GROUP BY MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM),
m AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SQL} AS oee_pct FROM g)
SELECT *, AVG(oee_pct) OVER (PARTITION BY MACHINE_SK ORDER BY YEAR_NUM, MONTH_NUM
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_oee_pct
FROM m
"""


def shift_ranking(wide: DataFrame) -> DataFrame:
    """Shifts ranked within each machine by OEE rounded to two decimals, best first, nulls last."""
    w = Window.partitionBy("MACHINE_SK").orderBy(M.round_half_up("oee_pct").desc_nulls_last())
    return (
        grouped_sums(wide, MACHINE + ["SHIFT_NAME"])
        .select(*MACHINE, "SHIFT_NAME", M.oee_pct().alias("oee_pct"))
        .withColumn("shift_rank", F.rank().over(w))
    )


SHIFT_RANKING_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, SHIFT_NAME, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_SK, MACHINE_NAME, SHIFT_NAME),
m AS (SELECT MACHINE_SK, MACHINE_NAME, SHIFT_NAME, {OEE_SQL} AS oee_pct FROM g)
SELECT *, CAST(RANK() OVER (PARTITION BY MACHINE_SK ORDER BY FLOOR(oee_pct * 100 + 0.5) / 100 DESC NULLS LAST) AS INTEGER)
       AS shift_rank
FROM m
"""


def oee_month_over_month(wide: DataFrame) -> DataFrame:
    """Plant OEE per month, rounded, against the previous month, with a trend label."""
    w = Window.orderBy(*MONTH)
    change = F.col("change_pts")
    return (
        grouped_sums(wide, MONTH)
        .select(*MONTH, M.round_half_up(M.oee_pct()).alias("oee_pct"))
        .withColumn("prev_oee_pct", F.lag("oee_pct").over(w))
        .withColumn("change_pts", F.col("oee_pct") - F.col("prev_oee_pct"))
        .withColumn(
            "trend",
            F.when(change > 0, F.lit("▲ Improving"))
            .when(change < 0, F.lit("▼ Declining"))
            .when(change == 0, F.lit("Stable")),
        )
    )


OEE_MONTH_OVER_MONTH_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT YEAR_NUM, MONTH_NUM, {OEE_SUMS_SQL} FROM w GROUP BY YEAR_NUM, MONTH_NUM),
m AS (SELECT YEAR_NUM, MONTH_NUM, FLOOR(({OEE_SQL}) * 100 + 0.5) / 100 AS oee_pct FROM g),
l AS (SELECT *, LAG(oee_pct) OVER (ORDER BY YEAR_NUM, MONTH_NUM) AS prev_oee_pct FROM m)
SELECT YEAR_NUM, MONTH_NUM, oee_pct, prev_oee_pct, oee_pct - prev_oee_pct AS change_pts,
       CASE WHEN oee_pct - prev_oee_pct > 0 THEN '▲ Improving'
            WHEN oee_pct - prev_oee_pct < 0 THEN '▼ Declining'
            WHEN oee_pct - prev_oee_pct = 0 THEN 'Stable' END AS trend
FROM l
"""


def downtime_severity(wide: DataFrame, critical: float = 40.0, high: float = 25.0) -> DataFrame:
    """Each machine's downtime split by type, flagged by its unplanned share."""
    return (
        grouped_sums(wide, MACHINE)
        .select(
            *MACHINE,
            F.col("sum_downtime").alias("total_downtime_min"),
            F.col("sum_unplanned").alias("unplanned_min"),
            F.col("sum_planned_stop").alias("planned_min"),
            (F.col("sum_downtime") - F.col("sum_unplanned") - F.col("sum_planned_stop")).alias("other_min"),
            M.unplanned_pct().alias("unplanned_pct"),
        )
        .withColumn("severity", M.severity("unplanned_pct", critical, high))
    )


DOWNTIME_SEVERITY_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_SK, MACHINE_NAME)
SELECT MACHINE_SK, MACHINE_NAME, sum_downtime AS total_downtime_min, sum_unplanned AS unplanned_min,
       sum_planned_stop AS planned_min,
       sum_downtime - sum_unplanned - sum_planned_stop AS other_min,
       {UNPLANNED_SQL} AS unplanned_pct,
       CASE WHEN {UNPLANNED_SQL} >= 40 THEN 'CRITICAL' WHEN {UNPLANNED_SQL} >= 25 THEN 'HIGH'
            ELSE 'MODERATE' END AS severity
FROM g
"""


def machine_vs_plant(wide: DataFrame, world_class: float = 85.0, critical: float = 60.0) -> DataFrame:
    """Each machine's OEE against the plant's, in four classes.

    The plant row is the sum of the machine rows (sums are additive), so the
    reporting rows are aggregated once; the one-row plant side is broadcast.
    """
    machines = grouped_sums(wide, MACHINE)
    # Only the sums OEE reads: both branches then prune to the same machine
    # aggregate, and Spark reuses its shuffle instead of recomputing it.
    plant = machines.agg(*[F.sum(c).alias(c) for c in M.OEE_INPUTS]).select(M.oee_pct().alias("plant_oee_pct"))
    oee = F.col("oee_pct")
    return (
        machines.select(*MACHINE, M.oee_pct().alias("oee_pct"))
        .crossJoin(F.broadcast(plant))
        .withColumn("diff_pts", oee - F.col("plant_oee_pct"))
        .withColumn(
            "status",
            F.when(oee >= world_class, F.lit("World Class"))
            .when(oee < critical, F.lit("Critical Underperformer"))
            .when(oee >= F.col("plant_oee_pct"), F.lit("Above Plant Average"))
            .when(oee.isNotNull(), F.lit("Below Plant Average")),
        )
    )


MACHINE_VS_PLANT_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, {OEE_SUMS_SQL} FROM w GROUP BY MACHINE_SK, MACHINE_NAME),
p AS (SELECT {OEE_SUMS_SQL} FROM w),
pl AS (SELECT {OEE_SQL} AS plant_oee_pct FROM p),
m AS (SELECT MACHINE_SK, MACHINE_NAME, {OEE_SQL} AS oee_pct FROM g)
SELECT MACHINE_SK, MACHINE_NAME, oee_pct, plant_oee_pct, oee_pct - plant_oee_pct AS diff_pts,
       CASE WHEN oee_pct >= 85 THEN 'World Class' WHEN oee_pct < 60 THEN 'Critical Underperformer'
            WHEN oee_pct >= plant_oee_pct THEN 'Above Plant Average'
            WHEN oee_pct IS NOT NULL THEN 'Below Plant Average' END AS status
FROM m CROSS JOIN pl
"""


def oee_drop_anomalies(wide: DataFrame, threshold: float = 10.0, lookback: int = 3) -> DataFrame:
    """Machine-months whose OEE falls more than ``threshold`` points below the mean of the previous months."""
    w = Window.partitionBy("MACHINE_SK").orderBy(*MONTH).rowsBetween(-lookback, -1)
    return (
        machine_monthly_oee(wide)
        .withColumn("baseline_pct", F.avg("oee_pct").over(w))
        .withColumn("drop_pts", F.col("baseline_pct") - F.col("oee_pct"))
        .where(F.col("drop_pts") > threshold)
        .select(*MACHINE, *MONTH, "oee_pct", "baseline_pct", "drop_pts")
    )


OEE_DROP_ANOMALIES_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SUMS_SQL} FROM w
      GROUP BY MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM),
m AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, {OEE_SQL} AS oee_pct FROM g),
b AS (SELECT *, AVG(oee_pct) OVER (PARTITION BY MACHINE_SK ORDER BY YEAR_NUM, MONTH_NUM
                                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline_pct FROM m)
SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM, oee_pct, baseline_pct, baseline_pct - oee_pct AS drop_pts
FROM b WHERE baseline_pct - oee_pct > 10
"""


def approx_downtime_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile downtime per stop for each machine type.

    Uses mergeable quantile sketches (``percentile_approx``): each task
    summarises its rows and only the sketches are shuffled, so a type holding
    most stops costs no more than any other. The rank error is at most
    1/accuracy of the stop count.
    """
    q = F.percentile_approx("DOWNTIME_MIN", [0.5, 0.9], accuracy)
    return (
        wide.where(F.col("DOWNTIME_MIN") > 0)
        .groupBy("MACHINE_TYPE")
        .agg(F.count(F.lit(1)).alias("stops"), q.alias("_q"))
        .select(
            "MACHINE_TYPE", "stops",
            F.col("_q")[0].cast("double").alias("p50_min"),
            F.col("_q")[1].cast("double").alias("p90_min"),
        )
    )


def oee_loss_minutes(wide: DataFrame) -> DataFrame:
    """Per machine, planned minutes split into the three OEE losses and fully productive time.

    Output is valued in minutes at theoretical speed: a unit takes
    planned / theoretical-max minutes. Availability loss is planned minus
    run time, speed loss is run time minus the ideal time of everything
    made, quality loss is the ideal time of defective output (made but not
    good), and the remainder is fully productive time; the four add up to
    planned time. Rows without a positive maximum contribute no ideal time.
    """
    per_unit = F.try_divide(F.col("PLANNED_TIME_MIN").cast("double"), F.col("THEORETICAL_MAX_OUTPUT").cast("double"))
    made = F.coalesce(F.col("ACTUAL_OUTPUT").cast("double") * per_unit, F.lit(0.0))
    good = F.coalesce(F.col("GOOD_UNITS").cast("double") * per_unit, F.lit(0.0))
    return (
        wide.groupBy(*MACHINE)
        .agg(
            F.sum(F.col("PLANNED_TIME_MIN").cast("bigint")).alias("planned_min"),
            F.sum(F.col("RUN_TIME_MIN").cast("bigint")).alias("_run"),
            F.sum(made).alias("_made"),
            F.sum(good).alias("fully_productive_min"),
        )
        .select(
            *MACHINE, "planned_min",
            (F.col("planned_min") - F.col("_run")).alias("availability_loss_min"),
            (F.col("_run").cast("double") - F.col("_made")).alias("speed_loss_min"),
            (F.col("_made") - F.col("fully_productive_min")).alias("quality_loss_min"),
            "fully_productive_min",
        )
    )


OEE_LOSS_MINUTES_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, CAST(SUM(PLANNED_TIME_MIN) AS BIGINT) AS planned_min,
             CAST(SUM(RUN_TIME_MIN) AS BIGINT) AS run_min,
             SUM(COALESCE(CAST(ACTUAL_OUTPUT AS DOUBLE) * (CAST(PLANNED_TIME_MIN AS DOUBLE)
                 / CAST(NULLIF(THEORETICAL_MAX_OUTPUT, 0) AS DOUBLE)), 0.0)) AS made,
             SUM(COALESCE(CAST(GOOD_UNITS AS DOUBLE) * (CAST(PLANNED_TIME_MIN AS DOUBLE)
                 / CAST(NULLIF(THEORETICAL_MAX_OUTPUT, 0) AS DOUBLE)), 0.0)) AS good
      FROM w GROUP BY MACHINE_SK, MACHINE_NAME)
SELECT MACHINE_SK, MACHINE_NAME, planned_min, planned_min - run_min AS availability_loss_min,
       CAST(run_min AS DOUBLE) - made AS speed_loss_min, made - good AS quality_loss_min,
       good AS fully_productive_min
FROM g
"""


def mtbf_mttr_by_machine(wide: DataFrame) -> DataFrame:
    """Per machine and month: unplanned breakdowns, mean run time between them and mean repair time.

    A breakdown is a record whose reason is in the Unplanned category.
    mtbf_min = run minutes / breakdowns, mttr_min = breakdown downtime /
    breakdowns; both null in a month without breakdowns.
    """
    unplanned = F.col("REASON_CATEGORY") == "Unplanned"
    return (
        wide.groupBy(*MACHINE, *MONTH)
        .agg(
            F.count_if(unplanned).alias("breakdowns"),
            F.sum(F.col("RUN_TIME_MIN").cast("bigint")).alias("run_min"),
            F.sum(F.when(unplanned, F.col("DOWNTIME_MIN").cast("bigint")).otherwise(F.lit(0).cast("bigint")))
            .alias("breakdown_min"),
        )
        .select(
            *MACHINE, *MONTH, "breakdowns", "run_min", "breakdown_min",
            M.ratio("run_min", "breakdowns").alias("mtbf_min"),
            M.ratio("breakdown_min", "breakdowns").alias("mttr_min"),
        )
    )


MTBF_MTTR_BY_MACHINE_SQL = f"""
WITH {WIDE_ROWS_SQL},
g AS (SELECT MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM,
             COUNT(*) FILTER (WHERE REASON_CATEGORY = 'Unplanned') AS breakdowns,
             CAST(SUM(RUN_TIME_MIN) AS BIGINT) AS run_min,
             CAST(SUM(CASE WHEN REASON_CATEGORY = 'Unplanned' THEN DOWNTIME_MIN ELSE 0 END) AS BIGINT) AS breakdown_min
      FROM w GROUP BY MACHINE_SK, MACHINE_NAME, YEAR_NUM, MONTH_NUM)
SELECT *, CAST(run_min AS DOUBLE) / CAST(NULLIF(breakdowns, 0) AS DOUBLE) AS mtbf_min,
       CAST(breakdown_min AS DOUBLE) / CAST(NULLIF(breakdowns, 0) AS DOUBLE) AS mttr_min
FROM g
"""
