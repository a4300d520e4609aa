"""Near-duplicate removal shuffles each text once when it picks the rows to keep."""

from __future__ import annotations

from shopmart.llm.ngram_join import keep_first_of_each_class


def test_kept_rows_are_shuffled_once(spark):
    # Made up for the test: a repeated row, a copy and a row without an id.
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (3, "another text of just six words"), (None, "alone")]
    kept = keep_first_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "text_hash" in line]
    found = [tuple(row) for row in kept.collect()]
    assert len(found) == 3 and set(found) == {rows[0], *rows[3:]}
