"""Text handling for landed exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.schema import NULL_TOKENS


def null_if_token(c: Column | str) -> Column:
    """Null when the text is exactly a missing-value token; otherwise unchanged.

    No trimming or case folding happens: ``" NA"`` stays text.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def sql_null_if_token(column: str) -> str:
    """The same rule as SQL text, for views and reference queries."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END"
