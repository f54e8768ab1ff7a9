"""Repairing landed records whose intended values are beyond doubt.

Only slips with one possible meaning are mended: another date format, blanks or
another case around a valid name, and a measure that follows from the two it is
defined by. Everything else stays as it was landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.schema import NULL_TOKENS, REASONS, SHIFTS
from shopfloor.sources.records import RECORDS_SQL

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_INT = 2**31 - 1


def _lower(c: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(c, UPPER, LOWER)


def repaired_date(record_date: Column, text: Column) -> Column:
    """The date, or if it is null the real day that the text gives as YYYY-M-D or D/M/YYYY."""
    text = F.trim(text)
    found = record_date
    for pattern, year, month, day in (("^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 1, 2, 3), ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 2, 1)):
        parts = [F.lpad(F.regexp_extract(text, pattern, i), n, "0") for i, n in ((year, 4), (month, 2), (day, 2))]
        found = F.coalesce(found, F.when(text.rlike(pattern), F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")))
    return found


def repaired_name(c: Column, names: list[str]) -> Column:
    """The valid name that the text equals without blanks at its ends and without regard to case, else the text."""
    plain = _lower(F.trim(c))
    found = c
    for name in names:
        found = F.when(plain == name.lower(), F.lit(name)).otherwise(found)
    return found


def repaired_machine(c: Column) -> Column:
    """The id without blanks at its ends and in upper case; null if that is a null token in any case."""
    c = F.trim(c)
    return F.when(~_lower(c).isin(sorted({t.lower() for t in NULL_TOKENS})), F.translate(c, LOWER, UPPER))


def _filled(whole: str, part: str, rest: str) -> dict[str, Column]:
    """The three measures of ``whole = part + rest``; one that alone is null is computed, unless it would be negative."""
    w, p, r = (F.col(c).cast("bigint") for c in (whole, part, rest))
    return {
        name: F.coalesce(name, F.when(value.between(0, MAX_INT), value).cast("int"))
        for name, value in ((whole, p + r), (part, w - r), (rest, w - p))
    }


def repair_records(records: DataFrame) -> DataFrame:
    """Typed records with repairs made; ``repaired`` names the changed columns in ascending order (Date for its value)."""
    mended = {
        "record_date": repaired_date(F.col("record_date"), F.col("Date")),
        "Shift": repaired_name(F.col("Shift"), [name for _, name, _, _ in SHIFTS]),
        "Downtime_Reason": repaired_name(F.col("Downtime_Reason"), [name for _, name, _, _ in REASONS]),
        "Machine_ID": repaired_machine(F.col("Machine_ID")),
        **_filled("Planned_Time_Min", "Run_Time_Min", "Downtime_Min"),
        **_filled("Actual_Output_Units", "Good_Units", "Defective_Units"),
    }
    changed = [
        F.when(~F.col(c).eqNullSafe(value), F.lit("Date" if c == "record_date" else c)) for c, value in mended.items()
    ]
    repaired = F.array_sort(F.array_compact(F.array(*changed)))
    return records.withColumns(mended | {"repaired": repaired})


def _repair_sql() -> str:
    def name(column: str, names: list[str]) -> str:
        cases = " ".join(f"WHEN '{n.lower()}' THEN '{n}'" for n in names)
        return f"CASE translate(trim({column}, ' '), '{UPPER}', '{LOWER}') {cases} ELSE {column} END"

    tokens = ", ".join(f"'{t.lower()}'" for t in NULL_TOKENS)
    fixes = {
        "record_date": r"""COALESCE(record_date,
            CASE WHEN regexp_full_match(trim(Date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
                   regexp_replace(regexp_replace(trim(Date, ' '), '-([0-9])(-|$)', '-0\1\2'), '-([0-9])$', '-0\1') AS DATE)
                 WHEN regexp_full_match(trim(Date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
                   split_part(trim(Date, ' '), '/', 3) || '-' || lpad(split_part(trim(Date, ' '), '/', 2), 2, '0') || '-'
                   || lpad(split_part(trim(Date, ' '), '/', 1), 2, '0') AS DATE) END)""",
        "Shift": name("Shift", [n for _, n, _, _ in SHIFTS]),
        "Downtime_Reason": name("Downtime_Reason", [n for _, n, _, _ in REASONS]),
        "Machine_ID": f"CASE WHEN lower(trim(Machine_ID, ' ')) NOT IN ({tokens}) THEN translate(trim(Machine_ID, ' '), '{LOWER}', '{UPPER}') END",
    }
    for whole, part, rest in (("Planned_Time_Min", "Run_Time_Min", "Downtime_Min"), ("Actual_Output_Units", "Good_Units", "Defective_Units")):
        for column, value in ((whole, f"{part} + {rest}"), (part, f"{whole} - {rest}"), (rest, f"{whole} - {part}")):
            fixes[column] = f"COALESCE({column}, CASE WHEN {value} >= 0 THEN {value} END)"
    valid = {c: ", ".join(f"'{r[1]}'" for r in rows) for c, rows in (("Shift", SHIFTS), ("Downtime_Reason", REASONS))}
    nulls = " OR ".join(f"x_{c} IS NULL" for c in fixes if c.endswith(("_Min", "_Units")))
    return "WITH " + RECORDS_SQL + f""",
f AS (SELECT *, {", ".join(f"{value} AS x_{c}" for c, value in fixes.items())} FROM r),
j AS (SELECT Source_File, Row_In_File,
        list_sort(list_filter([{", ".join(f"CASE WHEN x_{c} IS DISTINCT FROM {c} THEN '{'Date' if c == 'record_date' else c}' END" for c in fixes)}],
                              lambda x: x IS NOT NULL)) AS repaired,
        list_filter([CASE WHEN x_record_date IS NULL THEN 'bad_date' END,
          CASE WHEN x_Downtime_Reason IS NULL OR x_Downtime_Reason NOT IN ({valid['Downtime_Reason']}) THEN 'bad_reason' END,
          CASE WHEN x_Shift IS NULL OR x_Shift NOT IN ({valid['Shift']}) THEN 'bad_shift' END,
          CASE WHEN x_Machine_ID IS NULL THEN 'null_machine' END, CASE WHEN {nulls} THEN 'null_measure' END],
          lambda x: x IS NOT NULL) AS reasons FROM f)
SELECT * FROM j WHERE len(repaired) > 0 OR len(reasons) > 0
"""


# Reference SQL (DuckDB): every record that was repaired or still fails.
REPAIR_AND_LOAD_RECORDS_SQL = _repair_sql()
