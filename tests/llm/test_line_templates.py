"""Boilerplate lines, made up for the tests."""

from __future__ import annotations

from tryline.llm.line_templates import drop_template_lines


def test_templates_with_fields_are_dropped(spark):
    names = ["Ann", "Bob", "Cem", "Dee", "Eli", "Fay"]
    rows = [(k, f"Own line {'abcdefghijklmno'[k]} of this one\nPosted by user {names[k % 6]} on day {k} of May in the forum\nAll rights reserved.") for k in range(12)]
    rows += [(90, "Posted by user"), (91, None), (92, ""), (None, "All rights reserved.\n\nAll rights reserved."), (93, "word " * 20000), (5, rows[5][1])]
    got = [(r.doc_id, r.text, r.dropped_lines) for r in drop_template_lines(spark.createDataFrame(rows, "doc_id int, text string"), min_documents=5).collect()]
    by_id = {doc: (text, n) for doc, text, n in got}
    assert by_id[0] == (rows[0][1], 0)  # the first keeps its lines
    for k in range(1, 12):
        assert by_id[k][0].startswith("Own line") and "rights" not in by_id[k][0]
    assert by_id[None] == ("", 2)
    assert [by_id[k] for k in (90, 91, 92, 93)] == [(rows[12][1], 0), (None, 0), ("", 0), ("word " * 20000, 0)]
    assert len(got) == len(rows) and sum(doc == 5 for doc, _, _ in got) == 2


def test_frequent_field_values_stay_fields(spark):
    """Each name is in far more lines than make a template, each pair of names in few."""
    rows = [(k, f"This post by user{chr(97 + k % 20)} was moved to user{chr(97 + k // 20 % 20)} by the forum team") for k in range(2000)]
    # A rarer template and unlike lines in the same leaf.
    rows += [(5000 + k, f"This post by mistake has gone to folder{chr(97 + k % 20)} of all old posts") for k in range(40)]
    rows += [(6000 + k, "This post by " + " ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}{c}" for c in "abcdefghi")) for k in range(300)]
    got = {r.doc_id: r.dropped_lines for r in drop_template_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert {k for k in got if k < 6000 and not got[k]} == {0, 5000}
    assert not any(got[k] for k in got if k >= 6000)


def test_empty_table(spark):
    assert drop_template_lines(spark.createDataFrame([], "doc_id int, text string")).count() == 0
