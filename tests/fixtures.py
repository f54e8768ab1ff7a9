"""Small landed-record inputs built by the tests themselves (made-up rows)."""

import datetime as dt

from shopfloor.schema import EXPORT_COLUMNS, RAW_RECORD_SCHEMA

FIVE_ROWS = [
    # Date, Machine_ID, Machine_Name, Machine_Type, Max, Shift, Reason, Planned, Run, Down, Actual, Good, Defective
    ("2024-01-01", "M002", "Lathe", "CNC Lathe", 400, "Morning", "No Downtime", 480, 480, 0, 380, 361, 19),
    ("2024-01-01", "M001", "Line", "Assembly", 480, "Night", "Unplanned Breakdown", 480, 360, 120, 324, 243, 81),
    ("2024-02-29", "M001", "Line", "Assembly", 480, "Morning", "Tool Change", 480, 420, 60, 378, 378, 0),
    ("2024-02-29", "M001", "Renamed", "Assembly", 500, "Morning", "Power Failure", 480, 0, 480, 0, 0, 0),
    ("2024-12-30", "M002", "Lathe", "CNC Lathe", 400, "Afternoon", "Material Shortage", 480, 240, 240, 180, 171, 9),
]


def landed(spark, rows, source="landing/PL01/2024-W01.csv", received=dt.datetime(2025, 1, 6, 2, 0, 0),
           plant="PL01"):
    """Rows laid out as one landed file: Month, Weekday and note empty, lines numbered from 1."""
    out = []
    for i, r in enumerate(rows, start=1):
        values = dict(zip(EXPORT_COLUMNS[:13], r))
        values.update({"Month": None, "Weekday": None, "Plant": plant, "Operator_Note": None})
        out.append(tuple(values[c] for c in EXPORT_COLUMNS) + (source, i, received))
    return spark.createDataFrame(out, RAW_RECORD_SCHEMA)
