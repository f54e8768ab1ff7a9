"""Refreshing every reporting dataset from one consistent read of the stored star.

The five stored tables are read once, joined into the reporting rows and
checkpointed (the snapshot), and each dataset is
computed from them and written as its own table under one new version: a
reader sees the previous datasets until all new ones are written and
committed together. Datasets are written concurrently; Spark runs jobs
submitted from several threads side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import analytics as A
from shopfloor.operators import reports as D
from shopfloor.operators.wide import wide_rows
from shopfloor.runtime import materialize
from shopfloor.sources.star import Star
from shopfloor.sources.store import TableStore, new_version

# Every published dataset, by name, as a function of the reporting rows
# (slicer parameters at their defaults).
REPORTING_DATASETS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rolling_oee_3m": A.rolling_oee,
    "shift_ranking": A.shift_ranking,
    "oee_month_over_month": A.oee_month_over_month,
    "downtime_severity": A.downtime_severity,
    "machine_vs_plant": A.machine_vs_plant,
    "plant_kpis": D.plant_kpis,
    "machine_ranking": D.machine_ranking,
    "downtime_reason_share": D.downtime_reason_share,
    "monthly_oee_trend": D.monthly_oee_trend,
    "machine_components": D.machine_components,
    "machine_shift_oee": D.machine_shift_oee,
    "machine_downtime_reasons": D.machine_downtime_reasons,
    "machine_monthly_trend": D.machine_monthly_trend,
    "shift_gap_kpis": D.shift_gap_kpis,
    "oee_by_machine_type": D.oee_by_machine_type,
    "oee_by_weekday": D.oee_by_weekday,
    "defect_rate_by_machine_type": D.defect_rate_by_machine_type,
    "monthly_oee_by_shift": D.monthly_oee_by_shift,
    "downtime_kpis": D.downtime_kpis,
    "downtime_by_reason": D.downtime_by_reason,
    "monthly_downtime_peak": D.monthly_downtime_peak,
    "machine_reason_breakdown": D.machine_reason_breakdown,
    "machine_downtime_table": D.machine_downtime_table,
    "same_type_comparison": D.same_type_comparison,
    "shift_gap_by_machine": D.shift_gap_by_machine,
    "shift_gap_by_month": D.shift_gap_by_month,
    "downtime_concentration": D.downtime_concentration,
    "oee_spread_by_factor": D.oee_spread_by_factor,
}


def reporting_refresh(spark: SparkSession, star: Star, store_root: str, parallelism: int = 8,
                      datasets: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Compute and publish every reporting dataset; returns (dataset, rows) per dataset.

    All datasets are written under one new version, concurrently, and made
    visible by a single commit once every one is complete: readers switch
    from the previous set to the new one at once.
    """
    datasets = datasets or REPORTING_DATASETS
    # The joined reporting rows, checkpointed once, are the snapshot: each
    # stored table is read exactly once and every dataset derives from it.
    wide = materialize(wide_rows(star))
    store = TableStore(spark, store_root)
    version = new_version()

    def publish(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, int]:
        name, build = item
        store.write(version, name, build(wide))
        return name, store.read(name, version).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(publish, datasets.items()))
    store.commit(version, [name for name, _ in counts], note="reporting refresh")
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def _refresh_sql() -> str:
    parts = []
    for name in REPORTING_DATASETS:
        module = A if hasattr(A, f"{name.upper()}_SQL") else D
        sql = getattr(module, f"{name.upper()}_SQL")
        parts.append(f"SELECT '{name}' AS dataset, COUNT(*) AS rows FROM ({sql}) AS d")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): the row count of every published dataset.
REPORTING_REFRESH_SQL = _refresh_sql()
