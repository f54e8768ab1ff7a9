"""Fixed vocabulary and table layouts of the production data model.

Everything here is a plain constant: the three shifts, the eight downtime
reasons, the text tokens that mean "missing", the sanity bounds used by
profiling and the declared rules of the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Shifts: key, name, start and end (Night crosses midnight but keeps its date).
SHIFTS = [
    (1, "Morning", "06:00:00", "14:00:00"),
    (2, "Afternoon", "14:00:00", "22:00:00"),
    (3, "Night", "22:00:00", "06:00:00"),
]

# Downtime reasons: key, name, category, whether the plant controls it.
# Key 0 is reserved for records without downtime.
REASONS = [
    (0, "No Downtime", "No Downtime", False),
    (1, "Unplanned Breakdown", "Unplanned", True),
    (2, "Material Shortage", "Supply", True),
    (3, "Planned Maintenance", "Planned", False),
    (4, "Power Failure", "External", False),
    (5, "Quality Check Hold", "Quality", True),
    (6, "Operator Absence", "Labour", True),
    (7, "Tool Change", "Planned", False),
]

NO_DOWNTIME = "No Downtime"
UNPLANNED_CATEGORY = "Unplanned"
PLANNED_CATEGORY = "Planned"

# Text values that CSV exports use for a missing value (the pandas defaults).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Columns of a landed export, in export order, with their types.
EXPORT_FIELDS = [
    ("Date", T.StringType()),
    ("Machine_ID", T.StringType()),
    ("Machine_Name", T.StringType()),
    ("Machine_Type", T.StringType()),
    ("Theoretical_Max_Output", T.IntegerType()),
    ("Shift", T.StringType()),
    ("Downtime_Reason", T.StringType()),
    ("Planned_Time_Min", T.IntegerType()),
    ("Run_Time_Min", T.IntegerType()),
    ("Downtime_Min", T.IntegerType()),
    ("Actual_Output_Units", T.IntegerType()),
    ("Good_Units", T.IntegerType()),
    ("Defective_Units", T.IntegerType()),
    ("Month", T.StringType()),
    ("Weekday", T.StringType()),
    ("Plant", T.StringType()),
    ("Operator_Note", T.StringType()),
]
EXPORT_COLUMNS = [name for name, _ in EXPORT_FIELDS]

# Landing metadata added by the file loader; together they give file order.
LANDING_FIELDS = [
    ("Source_File", T.StringType()),
    ("Row_In_File", T.LongType()),
    ("Received_At", T.TimestampType()),
]
LANDING_COLUMNS = [name for name, _ in LANDING_FIELDS]

RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXPORT_FIELDS + LANDING_FIELDS]
)

# The order that defines "file order" of landed lines.
FILE_ORDER_COLUMNS = ["Received_At", "Source_File", "Row_In_File"]
LINE_KEY = ["Source_File", "Row_In_File"]
BUSINESS_KEY = ["Date", "Machine_ID", "Shift"]

MEASURE_COLUMNS = [
    "Planned_Time_Min", "Run_Time_Min", "Downtime_Min",
    "Actual_Output_Units", "Good_Units", "Defective_Units",
]

# Typed record columns kept by the scan, in output order.
RECORD_COLUMNS = [
    "Source_File", "Row_In_File", "Received_At", "file_order", "Date",
    "record_date", "Machine_ID", "Machine_Name", "Machine_Type",
    "Theoretical_Max_Output", "Shift", "Downtime_Reason", *MEASURE_COLUMNS,
    "Plant",
]

# Inclusive sanity bounds checked by profiling.
DEFAULT_BOUNDS = {
    "Planned_Time_Min": (400, 500),
    "Downtime_Min": (0, 480),
    "Run_Time_Min": (0, 480),
    "Good_Units": (0, 500),
    "Defective_Units": (0, 500),
}

# Star tables, their columns in stored order; the first column is the key.
STAR_TABLES = {
    "dim_machine": [
        ("MACHINE_SK", T.LongType()), ("MACHINE_ID", T.StringType()),
        ("MACHINE_NAME", T.StringType()), ("MACHINE_TYPE", T.StringType()),
        ("THEORETICAL_MAX_OUTPUT", T.IntegerType()),
    ],
    "dim_date": [
        ("DATE_KEY", T.LongType()), ("FULL_DATE", T.DateType()),
        ("DAY_NUM", T.IntegerType()), ("MONTH_NUM", T.IntegerType()),
        ("MONTH_NAME", T.StringType()), ("QUARTER", T.IntegerType()),
        ("YEAR_NUM", T.IntegerType()), ("WEEK_NUM", T.IntegerType()),
        ("WEEKDAY_NUM", T.IntegerType()), ("WEEKDAY", T.StringType()),
    ],
    "dim_shift": [
        ("SHIFT_SK", T.LongType()), ("SHIFT_NAME", T.StringType()),
        ("SHIFT_START_TIME", T.StringType()), ("SHIFT_END_TIME", T.StringType()),
    ],
    "dim_downtime_reason": [
        ("REASON_SK", T.LongType()), ("REASON_NAME", T.StringType()),
        ("REASON_CATEGORY", T.StringType()), ("CONTROLLABLE", T.BooleanType()),
    ],
    "fact_oee_daily": [
        ("FACT_SK", T.LongType()), ("DATE_KEY", T.LongType()),
        ("MACHINE_SK", T.LongType()), ("SHIFT_SK", T.LongType()),
        ("REASON_SK", T.LongType()), ("PLANNED_TIME_MIN", T.IntegerType()),
        ("RUN_TIME_MIN", T.IntegerType()), ("DOWNTIME_MIN", T.IntegerType()),
        ("ACTUAL_OUTPUT", T.IntegerType()), ("GOOD_UNITS", T.IntegerType()),
        ("DEFECTIVE_UNITS", T.IntegerType()),
    ],
}
STAR_ORDER = ["dim_machine", "dim_shift", "dim_downtime_reason", "dim_date", "fact_oee_daily"]

FACT_MEASURES = [
    "PLANNED_TIME_MIN", "RUN_TIME_MIN", "DOWNTIME_MIN",
    "ACTUAL_OUTPUT", "GOOD_UNITS", "DEFECTIVE_UNITS",
]

# Foreign key of the fact -> (dimension table, its key column).
FOREIGN_KEYS = [
    ("DATE_KEY", "dim_date"),
    ("MACHINE_SK", "dim_machine"),
    ("SHIFT_SK", "dim_shift"),
    ("REASON_SK", "dim_downtime_reason"),
]

# Declared text lengths of the star (VARCHAR(n)).
MAX_LENGTHS = [
    ("dim_machine", "MACHINE_ID", 10),
    ("dim_machine", "MACHINE_NAME", 50),
    ("dim_machine", "MACHINE_TYPE", 50),
    ("dim_date", "MONTH_NAME", 15),
    ("dim_date", "WEEKDAY", 15),
    ("dim_shift", "SHIFT_NAME", 20),
    ("dim_downtime_reason", "REASON_NAME", 50),
    ("dim_downtime_reason", "REASON_CATEGORY", 30),
]


def star_schema(table: str) -> T.StructType:
    """The stored Spark schema of one star table."""
    return T.StructType([T.StructField(n, t, True) for n, t in STAR_TABLES[table]])
