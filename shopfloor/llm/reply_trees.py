"""Turning reply trees into formatted conversations.

Messages point to the message they answer. Every leaf stands for one path from
its root. Self-joins double the distance between a message and the ancestor it
knows, so a thread of n messages takes log2(n) joins. They also sum the scores
on the way, by which paths are ranked. Only the chosen paths are then listed
message by message, and written with a template that marks turns. A template mark inside a text gets one more backslash in front,
which reading takes away again, so that texts come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopfloor.runtime import materialize

LEARNED_ROLE = "assistant"


def _unique(messages: DataFrame) -> DataFrame:
    """One message for each id of a tree, the smallest by parent, score, role and text."""
    rest = F.struct("parent_id", "score", "role", "text")
    return messages.groupBy("tree_id", "message_id").agg(F.min(rest).alias("rest")).select("tree_id", "message_id", "rest.*")


def ancestor_jumps(messages: DataFrame) -> list[DataFrame]:
    """Tables (tree_id, message_id, up, path_score), of which number k leads 2 ** k messages up.

    ``up`` is null above the root; ``path_score`` sums the messages on the way.
    In the last table every message that has a root is past it, and any other
    one hangs on a cycle.
    """
    ids = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    first = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("path_score"))
    first = first.join(ids, ["tree_id", "parent_id"], "left").select("tree_id", "message_id", "up", "path_score")
    jumps = [materialize(first)]
    largest = jumps[0].groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(jumps) - 1) < largest and not jumps[-1].where("up is not null").isEmpty():
        above = jumps[-1].select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("path_score").alias("s"))
        score = (F.col("path_score") + F.coalesce("s", F.lit(0.0))).alias("path_score")
        joined = jumps[-1].join(above, ["tree_id", "up"], "left")
        jumps.append(materialize(joined.select("tree_id", "message_id", F.col("next").alias("up"), score)))
    return jumps


def best_leaves(jumps: list[DataFrame], per_tree: int) -> DataFrame:
    """(tree_id, leaf_id, path_score) of each tree's ``per_tree`` best paths; ties go to the smaller leaf id."""
    answered = jumps[0].select("tree_id", F.col("up").alias("message_id")).where("message_id is not null")
    leaves = jumps[-1].where("up is null").join(answered, ["tree_id", "message_id"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "message_id")
    best = leaves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_tree)
    return best.select("tree_id", F.col("message_id").alias("leaf_id"), "path_score")


def path_messages(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``leaves`` with one row for each message on the path to the root, ``height`` messages above the leaf.

    Each jump, the longest first, adds to every message found so far the one
    that far above it (the last table leads past every root). Heights are sums of different powers of two, so each
    message is found once.
    """
    found = leaves.select("*", F.col("leaf_id").alias("message_id"), F.lit(0).alias("height"))
    for k in reversed(range(len(jumps) - 1)):
        joined = found.join(jumps[k].where("up is not null").select("tree_id", "message_id", "up"), ["tree_id", "message_id"], "left")
        own = F.struct("message_id", "height")
        above = F.struct(F.col("up").alias("message_id"), (F.col("height") + 2**k).alias("height"))
        both = F.when(F.col("up").isNull(), F.array(own)).otherwise(F.array(own, above))
        found = joined.select(*leaves.columns, F.inline(both))
    return found


def escape(text: Column) -> Column:
    """One more backslash before every template mark in a text."""
    return F.regexp_replace(text, r"\\*</?turn", r"\\$0")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def _role_name(role: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    for mark, code in (("%", "%25"), ("<", "%3C"), (">", "%3E"), ("\\", "%5C")):
        role = F.replace(role, F.lit(mark), F.lit(code))
    return role


def _read_role(role: Column) -> Column:
    for mark, code in (("\\", "%5C"), (">", "%3E"), ("<", "%3C"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(mark))
    return role


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One formatted conversation for each chosen path.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; more
    columns are ignored. Returns tree_id, leaf_id, path_score, ``formatted``
    and ``loss_spans``: start (from 1) and length, in characters, of each text
    of the assistant. A null text or role counts as empty. A parent that is null
    or missing makes its child a root. Messages on or below a cycle of replies
    have no root and are left out, as are those without a tree or an id. Of
    messages with the same id in a tree, the smallest by parent, score, role and
    text counts. An empty table gives no rows.
    """
    messages = _unique(messages)
    jumps = ancestor_jumps(messages)
    turns = path_messages(best_leaves(jumps, per_tree), jumps).withColumn("turn", -F.col("height"))
    turns = turns.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    head = F.concat(F.lit("<turn "), _role_name(F.col("role")), F.lit(">\n"))
    turn = F.struct(
        "turn", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned")
    )
    paths = turns.groupBy("tree_id", "leaf_id", "path_score").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    tail = "\n</turn>\n"
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(tail)))
    begin = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "turns",
        begin,
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["text"]) + len(tail)).alias("at"),
            F.when(
                t["learned"],
                F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("length")))),
            )
            .otherwise(a["spans"])
            .alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return paths.select("tree_id", "leaf_id", "path_score", F.array_join(pieces, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts, in order, of a formatted conversation."""
    turn = r"(?s)<turn ([^>]*)>\n(.*?)\n</turn>\n"
    roles, texts = F.regexp_extract_all(formatted, F.lit(turn), 1), F.regexp_extract_all(formatted, F.lit(turn), 2)
    return F.zip_with(roles, texts, lambda r, t: F.struct(_read_role(r).alias("role"), unescape(t).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Conversations kept as rows by turn (conv_id, turn, role, text), as threads without branches.

    Each row answers the row before it. Rows of equal turn are ordered by role
    and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text")
    return rows.withColumn("parent_id", F.col("message_id") - 1).withColumn("score", F.lit(0.0))
