"""Mending a stored star that partial and repeated loads have damaged.

Every stored FACT_SK either stays in the mended fact, or is listed with the
reason why it left. Dimensions stay as they are, and no missing dimension row is
made up. A mended star has nothing left to mend.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import star_build as T
from shopfloor.operators import validation as V
from shopfloor.operators.wide import FACT_COLUMNS, WIDE_ROWS_SQL, distinct_facts
from shopfloor.runtime import DEFAULT_BROADCAST_ROWS, lookup_side, materialize, row_count_at_most
from shopfloor.schema import STAR_ORDER
from shopfloor.sources.star import Star
from shopfloor.sources.store import TableStore

KEPT_KEY = ["FULL_DATE", "MACHINE_ID", "SHIFT_NAME"]


def judged_facts(star: Star, keep_last: bool = False) -> DataFrame:
    """Each FACT_SK once, with ``reason``: orphan, duplicate, or null for a row that stays.

    An orphan lacks a dimension row for one of its keys. Of the others with one
    business key, the smallest FACT_SK stays (or the largest, with ``keep_last``).
    """
    machines = star.dim_machine.select("MACHINE_SK", "MACHINE_ID")
    machines = lookup_side(machines, row_count_at_most(machines, DEFAULT_BROADCAST_ROWS))
    keyed = materialize(
        distinct_facts(star.fact_oee_daily, star.fact_keys_unique)
        .join(F.broadcast(star.dim_date.select("DATE_KEY", "FULL_DATE")), "DATE_KEY", "left")
        .join(machines, "MACHINE_SK", "left")
        .join(F.broadcast(star.dim_shift.select("SHIFT_SK", "SHIFT_NAME")), "SHIFT_SK", "left")
        .join(F.broadcast(star.dim_downtime_reason.select("REASON_SK", "REASON_NAME")), "REASON_SK", "left")
    )
    complete = F.col("REASON_NAME").isNotNull()
    for c in KEPT_KEY:
        complete = complete & F.col(c).isNotNull()
    chosen = (F.max if keep_last else F.min)("FACT_SK").alias("FACT_SK")
    stays = keyed.where(complete).groupBy(*KEPT_KEY).agg(chosen).select("FACT_SK", F.lit(True).alias("stays"))
    reason = F.when(~complete, F.lit("orphan")).when(F.col("stays").isNull(), F.lit("duplicate"))
    return keyed.join(stays, "FACT_SK", "left").select(*FACT_COLUMNS, reason.alias("reason"))


def mend_stored_star(star: Star, store_root: str, keep_last: bool = False) -> tuple[Star, DataFrame, DataFrame]:
    """Publish the mended star and the removed rows as one unit; returns (star, removed, validation report)."""
    judged = materialize(judged_facts(star, keep_last))
    mended = replace(star, fact_oee_daily=judged.where("reason is null").drop("reason"))
    tables = {name: T.conform(mended.table(name), name) for name in STAR_ORDER}
    tables["fact_oee_daily"] = T.clustered_fact(tables["fact_oee_daily"])
    store = TableStore(judged.sparkSession, store_root)
    version = store.publish(tables | {"removed_facts": judged.where("reason is not null")}, note="mended star")
    written = Star(**{name: store.read(name, version) for name in STAR_ORDER}, fact_keys_unique=True)
    return written, store.read("removed_facts", version), V.star_validation_report(written)


# Reference SQL (DuckDB): every FACT_SK that leaves the fact.
MEND_STORED_STAR_SQL = "WITH " + WIDE_ROWS_SQL + """,
d AS (SELECT FACT_SK, ROW_NUMBER() OVER (PARTITION BY FULL_DATE, MACHINE_ID, SHIFT_NAME ORDER BY FACT_SK) AS k FROM w)
SELECT FACT_SK, 'orphan' AS reason FROM fact WHERE FACT_SK NOT IN (SELECT FACT_SK FROM w)
UNION ALL SELECT FACT_SK, 'duplicate' FROM d WHERE k > 1
"""
