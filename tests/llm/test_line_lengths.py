"""Short lines are judged when asked for, and the text of lines is not shuffled to count them."""

from shopfloor.llm.line_templates import drop_boilerplate_lines


def test_one_word_lines_are_dropped_only_when_asked(spark):
    rows = [(i, f"Menu\nown words of text {chr(97 + i)} {chr(107 + i)} {chr(98 + i)}") for i in range(12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_boilerplate_lines(documents).collect()}
    assert kept == dict(rows)
    short = {r.doc_id: r.text for r in drop_boilerplate_lines(documents, min_tokens=1).collect()}
    assert short == {i: text.split("\n")[1] for i, text in rows}


def test_templates_are_counted_without_their_text(spark):
    rows = [(i, f"one line that all of these texts share\nown words of text {chr(97 + i)}") for i in range(12)]
    kept = drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.n_dropped_lines for r in kept.collect()} == {1}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(template_hash#" in plan and "hashpartitioning(template#" not in plan
