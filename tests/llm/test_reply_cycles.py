"""Reply trees with odd links. All messages are made up for the tests."""

from pyspark.sql import functions as F

from shopfloor.llm.reply_trees import format_conversations, read_turns

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def _texts(spark, rows, per_tree=1):
    done = format_conversations(spark.createDataFrame(rows, SCHEMA), per_tree)
    read = done.select("tree_id", "leaf_id", read_turns(F.col("formatted"))["text"].alias("texts"))
    return {(r.tree_id, r.leaf_id): r.texts for r in read.collect()}


def test_a_cycle_leaves_other_messages_alone(spark):
    rows = [
        (1, 1, None, "user", "root", 0.0),
        (1, 2, 1, "assistant", "reply", 1.0),
        (1, 3, 4, "user", "cycle", 9.0),
        (1, 4, 3, "user", "cycle", 9.0),
        (1, 5, 4, "user", "below the cycle", 9.0),
        (2, 1, 1, "user", "answers itself", 0.0),
        (3, 7, 99, "user", "parent is missing", None),
    ]
    assert _texts(spark, rows, 5) == {(1, 2): ["root", "reply"], (3, 7): ["parent is missing"]}


def test_long_threads_and_branches(spark):
    thread = [(1, i, i - 1 if i else None, "user", f"m{i}", 0.0) for i in range(21)]
    # A better branch from message 4, given twice.
    branch = [(1, 30, 4, "assistant", "branch", 2.0)] * 2
    found = _texts(spark, thread + branch, 2)
    assert found == {(1, 20): [f"m{i}" for i in range(21)], (1, 30): [f"m{i}" for i in range(5)] + ["branch"]}
    assert list(_texts(spark, thread + branch)) == [(1, 30)]


def test_no_messages_give_no_conversations(spark):
    assert _texts(spark, []) == {}
