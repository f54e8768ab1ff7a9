"""Results must not depend on how Spark partitions the work."""

import os

import pytest

from shopfloor import datasets as J
from tests.conftest import tables_dir

JOBS = [
    J.machine_oee_scorecard, J.oee_mean_of_rows_by_machine, J.rolling_oee_3m, J.machine_ranking,
    J.scan_shift_records, J.plant_oee_from_records, J.profile_report, J.downtime_concentration,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_same_rows_at_any_shuffle_partition_count(spark, job):
    tables = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, job(spark, tables).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_library_and_tests_stand_alone():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder in ("shopfloor", "tests"):
        for base, _, files in os.walk(os.path.join(root, folder)):
            for name in files:
                if name.endswith(".py") and name != os.path.basename(__file__):
                    text = open(os.path.join(base, name), encoding="utf-8").read()
                    assert "import __spark_entry__" not in text and "from _checks" not in text, name
