"""Removal of boilerplate lines through a fixed-depth tree of line templates.

Lines are parsed like log messages. The tree has a fixed depth: a line's leaf
follows from its number of tokens and its first tokens, where a token with a
digit counts as a variable. Inside a leaf, a token that stands at the same
place in many lines is a constant and any other token is a variable field, so
lines that differ only in such fields share one template. A template that
recurs across documents is boilerplate, and its lines are dropped. The longer a
template, the fewer documents are needed. A passage that only a few share is
content, so it stays in one of them.

A whole document that was copied many times is not boilerplate: near-duplicate
removal keeps one copy of it. Such copies are told by signatures of the rest of
the document (the smallest hashes of its other lines, in several orders), which
copies share and documents that merely contain the same line do not.

All steps are DataFrame functions; hot lines collapse in partial aggregates.
Tokens and templates are counted by their hashes, so that shuffles do not carry
the text of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.rows import free_name, row_key
from shopfloor.runtime import lookup_side, materialize, row_count_at_most

VARIABLE = "<*>"
LEADING_TOKENS = 3
# Hashes of leaves, or of their constants, that are broadcast at most (tens of MB).
BROADCAST_LEAVES = 1_000_000
# Each mask puts line hashes in another order. Another line that recurs as well may come first in one, hardly in all.
ORDERS = (0, 1 << 62, -1 << 63, -1 << 62)


def parsed_lines(documents: DataFrame, min_tokens: int = 3) -> DataFrame:
    """One row for each line of enough tokens: row, line number, tokens, leaf and the signatures of the document's other lines."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    docs = documents.select(row_key().alias("row"), lines.alias("lines"))
    hashes = F.transform("lines", lambda x: F.when(F.trim(x) != "", F.xxhash64(x)))
    distinct = F.array_compact(F.array_distinct(hashes))

    def first(mask: int) -> Column:
        return F.slice(F.sort_array(F.transform(distinct, lambda h: h.bitwiseXOR(F.lit(mask)))), 1, 2)

    first_two = F.array(*[first(m) for m in ORDERS])
    # Parsed below the generator, so that each line is parsed once however often its tokens are used. Each token is
    # tried once from its start; a pattern free to start anywhere is quadratic in long tokens.
    tokens = F.transform(
        "lines", lambda x: F.array_remove(F.split(F.regexp_replace(x, r"(?<!\S)[^\s\d]*+\d\S*+", VARIABLE), r"\s+"), "")
    )
    rows = docs.select("row", hashes.alias("hashes"), first_two.alias("first_two"), F.posexplode(tokens).alias("line", "tokens"))
    rows = rows.where(F.size("tokens") >= min_tokens)
    own = F.get("hashes", F.col("line"))
    others = [
        F.when(F.get(two, F.lit(0)) == own.bitwiseXOR(F.lit(m)), F.get(two, F.lit(1))).otherwise(F.get(two, F.lit(0)))
        for m, two in ((m, F.col("first_two")[i]) for i, m in enumerate(ORDERS))
    ]
    rows = rows.select("row", "line", "tokens", F.array(*others).alias("signatures"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS))
    return rows.withColumn("leaf", leaf)


def _needed(min_documents: int, lengths: tuple[int, int]) -> Column:
    """How many documents a line's template must stand in: all up to the first of ``lengths``, two from the second on."""
    short, long = lengths
    fewer = F.floor((F.size("tokens") - short) * (min_documents - 2) / (long - short))
    return F.least(F.lit(min_documents), F.greatest(F.lit(2), min_documents - fewer))


def _recurring_leaves(lines: DataFrame, min_documents: int, lengths: tuple[int, int]) -> DataFrame:
    """Leaves found in enough different texts."""
    texts = lines.groupBy("leaf", "row.text_hash").agg(F.max(_needed(min_documents, lengths)).alias("needed"))
    counts = texts.groupBy("leaf").agg(F.count("*").alias("texts"), F.max("needed").alias("needed"))
    return counts.where("texts >= needed").select("leaf", "needed")


def _recurring_templates(parsed: DataFrame, min_documents: int) -> DataFrame:
    """Templates found in enough different texts, of which most differ in their other lines too.

    ``keeper`` is the text that keeps its lines if only a few have them. Among few texts one order may mislead, so the
    median of all orders counts.
    """
    texts = parsed.groupBy("template_hash", "needed", "row.text_hash").agg(F.min("signatures").alias("signatures"))
    rest = texts.select("template_hash", "needed", "text_hash", F.posexplode("signatures").alias("order", "signature"))
    rest = rest.groupBy("template_hash", "needed", "order", "signature").agg(F.count("*").alias("n"), F.min("text_hash").alias("first"))
    rest = rest.groupBy("template_hash", "needed", "order").agg(F.count("*").alias("signatures"), F.sum("n").alias("texts"), F.min("first").alias("first"))
    counts = rest.groupBy("template_hash", "needed").agg(
        F.max("signatures").alias("most"), F.median("signatures").alias("usual"), F.max("texts").alias("texts"), F.min("first").alias("first")
    )
    few = F.col("texts") < min_documents
    differ = 2 * F.when(few, F.col("usual")).otherwise(F.col("most")) > F.col("texts")
    return counts.where((F.col("texts") >= F.col("needed")) & differ).select("template_hash", F.when(few, F.col("first")).alias("keeper"))


def boilerplate_lines(
    documents: DataFrame, min_documents: int = 10, constant_percent: int = 80, min_tokens: int = 3, lengths: tuple[int, int] = (10, 50)
) -> DataFrame:
    """(row, line, template) of every line whose template recurs across documents.

    Lines of fewer than ``min_tokens`` tokens recur by chance and are left alone; with 1, all lines are judged. A
    template of up to ``lengths[0]`` tokens needs ``min_documents`` documents, one of ``lengths[1]`` or more needs two.
    """
    lines = parsed_lines(documents, min_tokens)
    leaves = materialize(_recurring_leaves(lines, min_documents, lengths))
    candidates = materialize(lines.join(lookup_side(leaves, row_count_at_most(leaves, BROADCAST_LEAVES)), "leaf"))
    fields = candidates.select("leaf", "needed", F.explode(F.transform("tokens", lambda t, i: F.xxhash64(i, t))).alias("constant"))
    frequent = fields.groupBy("leaf", "needed", "constant").count().where("count >= needed")
    frequent = materialize(frequent.select("leaf", "constant"))
    fits = row_count_at_most(frequent, BROADCAST_LEAVES)
    constants = lookup_side(frequent.groupBy("leaf").agg(F.collect_set("constant").alias("constants")), fits)
    fixed = F.transform(
        "tokens", lambda t, i: F.when(F.array_contains("constants", F.xxhash64(i, t)), t).otherwise(F.lit(VARIABLE))
    )
    parsed = candidates.join(constants, "leaf").select("row", "line", "needed", "signatures", fixed.alias("template"))
    variables = F.size(F.filter("template", lambda t: t == VARIABLE))
    parsed = parsed.where(100 * variables <= (100 - constant_percent) * F.size("template"))
    parsed = parsed.withColumn("template", F.array_join("template", " ")).withColumn("template_hash", F.xxhash64("template"))
    templates = _recurring_templates(parsed, min_documents)
    found = parsed.join(templates, "template_hash").where(~F.col("row.text_hash").eqNullSafe(F.col("keeper")))
    return found.select("row", "line", "template")


def drop_boilerplate_lines(
    documents: DataFrame, min_documents: int = 10, constant_percent: int = 80, min_tokens: int = 3, lengths: tuple[int, int] = (10, 50)
) -> DataFrame:
    """The documents with their boilerplate lines removed, plus ``n_lines`` and ``n_dropped_lines``.

    All columns of the input stay (a column of the same name as a new one is
    replaced). Lines keep their order. A null text stays null and has no lines;
    a text that is all boilerplate becomes empty. Exact repeats of a document
    row are treated alike. The parameters are those of ``boilerplate_lines``.
    """
    row, lines = free_name(documents, "row_key"), free_name(documents, "dropped_lines")
    dropped = boilerplate_lines(documents, min_documents, constant_percent, min_tokens, lengths)
    dropped = dropped.groupBy(F.col("row").alias(row)).agg(F.collect_set("line").alias(lines))
    joined = documents.withColumn(row, row_key()).join(dropped, row, "left")
    all_lines = F.split("text", "\n")
    left = F.filter(all_lines, lambda x, i: ~F.array_contains(lines, i))
    return (
        joined.withColumn("n_lines", F.coalesce(F.size(all_lines), F.lit(0)))
        .withColumn("n_dropped_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("text", F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .drop(row, lines)
    )
