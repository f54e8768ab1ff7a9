"""Identity of document rows, for results that are joined back to their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(text: Column | None = None) -> Column:
    """Key of a document row: its id with a hash of its text.

    Structs with null fields compare as equal, so rows without an id keep
    results of their own. Exact repeats of a row share one key and get the same
    result.
    """
    text = F.col("text") if text is None else text
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def free_name(documents: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the documents has it."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``row_key()`` is not in the column ``row`` of ``rejected``."""
    key = free_name(documents, "row_key")
    rejected = rejected.select(F.col("row").alias(key)).distinct()
    return documents.withColumn(key, row_key()).join(rejected, key, "left_anti").drop(key).select(documents.columns)
