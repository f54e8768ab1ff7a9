"""Breakdown risk per machine and shift for the next scheduled shift.

History is every production record known for a machine and shift: the
stored fact (read through its dimensions) and the landed records, one row
per business key (date, machine, shift). Of several versions the latest
landed one wins, else the latest stored row. Each shift either had an
unplanned breakdown or not.

The estimate is an empirical-Bayes rate with recency weighting:

* each past shift weighs ``0.5 ** (age_days / half_life_days)``, age counted
  back from the machine's latest recorded day;
* the machine-type-and-shift breakdown rate is the prior, worth
  ``prior_strength`` shifts;
* risk = (weighted breakdowns + prior_strength * prior) /
         (weighted shifts + prior_strength).

The history is shuffled once to resolve versions and aggregated once per
(machine, shift); everything after that works on those small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.wide import distinct_facts
from shopfloor.runtime import DEFAULT_BROADCAST_ROWS, lookup_side, materialize, row_count_at_most, tasks_for
from shopfloor.schema import REASONS, SHIFTS, UNPLANNED_CATEGORY
from shopfloor.sources.star import Star

HISTORY_KEY = ["record_date", "Machine_ID", "Shift"]
UNPLANNED_REASONS = [name for _, name, cat, _ in REASONS if cat == UNPLANNED_CATEGORY]


def star_history(star: Star) -> DataFrame:
    """Stored fact rows as history candidates: key, machine type, breakdown flag and load order."""
    rows = (
        distinct_facts(star.fact_oee_daily)
        .join(F.broadcast(star.dim_date.select("DATE_KEY", F.col("FULL_DATE").alias("record_date"))), "DATE_KEY")
        .join(star.dim_machine.select("MACHINE_SK", F.col("MACHINE_ID").alias("Machine_ID"),
                                      F.col("MACHINE_TYPE").alias("Machine_Type")), "MACHINE_SK")
        .join(F.broadcast(star.dim_shift.select("SHIFT_SK", F.col("SHIFT_NAME").alias("Shift"))), "SHIFT_SK")
        .join(F.broadcast(star.dim_downtime_reason.select("REASON_SK", "REASON_CATEGORY")), "REASON_SK")
    )
    return rows.select(
        *HISTORY_KEY, "Machine_Type",
        (F.col("REASON_CATEGORY") == UNPLANNED_CATEGORY).alias("breakdown"),
        F.struct(F.lit(0).alias("source"), F.lit(None).cast("timestamp").alias("received"),
                 F.lit(None).cast("string").alias("file"), F.col("FACT_SK").alias("line")).alias("_rank"),
    )


def record_history(records: DataFrame) -> DataFrame:
    """Landed records with a known shift and reason as history candidates, ranked by file order."""
    shifts = [name for _, name, _, _ in SHIFTS]
    reasons = [name for _, name, _, _ in REASONS]
    return records.where(
        F.col("record_date").isNotNull() & F.col("Machine_ID").isNotNull()
        & F.col("Shift").isin(shifts) & F.col("Downtime_Reason").isin(reasons)
    ).select(
        *HISTORY_KEY, "Machine_Type",
        F.col("Downtime_Reason").isin(UNPLANNED_REASONS).alias("breakdown"),
        F.struct(F.lit(1).alias("source"), F.col("Received_At").alias("received"),
                 F.col("Source_File").alias("file"), F.col("Row_In_File").alias("line")).alias("_rank"),
    )


def production_history(star: Star, records: DataFrame) -> DataFrame:
    """One row per business key: the latest landed version, else the latest stored row.

    Both sources are unioned and resolved in a single aggregate per key, so
    the history is shuffled once, by machine.
    """
    both = record_history(records).unionByName(star_history(star))
    both = both.repartition(tasks_for(records) + tasks_for(star.fact_oee_daily), "Machine_ID")
    latest = F.max_by(F.struct("Machine_Type", "breakdown"), "_rank")
    return both.groupBy(*HISTORY_KEY).agg(latest.alias("_r")).select(
        *HISTORY_KEY, F.col("_r.Machine_Type").alias("Machine_Type"), F.col("_r.breakdown").alias("breakdown")
    )


def breakdown_risk(history: DataFrame, half_life_days: float = 90.0, prior_strength: float = 20.0) -> DataFrame:
    """Chance of an unplanned breakdown in each machine's next shift of each kind.

    A shift's weight halves with every ``half_life_days`` of age, counted from
    the machine's latest day, so no weight exceeds 1. Priors work on the small
    per-shift rows only.
    """
    history = materialize(history)
    latest = history.groupBy("Machine_ID").agg(F.max("record_date").alias("as_of_date"))
    aged = history.join(lookup_side(latest, row_count_at_most(latest, DEFAULT_BROADCAST_ROWS)), "Machine_ID")
    age = F.datediff("as_of_date", "record_date").cast("double")
    weight = F.pow(F.lit(2.0), -age / F.lit(float(half_life_days)))
    weighted = aged.groupBy("Machine_ID", "Shift", "as_of_date").agg(
        F.count(F.lit(1)).alias("shifts_observed"),
        F.sum(F.col("breakdown").cast("bigint")).alias("breakdowns"),
        F.max(F.when(F.col("breakdown"), F.col("record_date"))).alias("last_breakdown_date"),
        F.sum(weight * F.col("breakdown").cast("double")).alias("_wb"),
        F.sum(weight).alias("_wn"),
        F.max_by("Machine_Type", "record_date").alias("Machine_Type"),
    )
    # The prior is a window over the per-shift rows, not a second aggregate
    # joined back, so the history is read once.
    by_type = Window.partitionBy("Machine_Type", "Shift")
    k = F.lit(float(prior_strength))
    return (
        weighted.withColumn(
            "prior_rate",
            F.coalesce(F.try_divide(F.sum("_wb").over(by_type), F.sum("_wn").over(by_type)), F.lit(0.0)),
        )
        .select(
            "Machine_ID", "Shift", "Machine_Type", "as_of_date", "shifts_observed", "breakdowns",
            "last_breakdown_date",
            (F.lit(100.0) * F.col("prior_rate")).alias("prior_rate_pct"),
            (F.lit(100.0) * (F.col("_wb") + k * F.col("prior_rate")) / (F.col("_wn") + k)).alias("risk_pct"),
        )
    )


def breakdown_risk_forecast(star: Star, records: DataFrame, half_life_days: float = 90.0,
                            prior_strength: float = 20.0) -> DataFrame:
    """Risk per machine and shift from the stored star and the landed records."""
    return breakdown_risk(production_history(star, records), half_life_days, prior_strength)
