"""Session helpers: staging and concurrent job submission."""

from __future__ import annotations

import pytest

from tryline.session import run_concurrently, stage


def test_stage_keeps_schema_and_order(spark):
    df = spark.createDataFrame([("b", 2, "x"), ("a", 1, "y")], "p string, n int, v string")
    out = stage(df, "test-order", ["p"])
    assert out.columns == df.columns
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "y"), ("b", 2, "x")]


def test_empty_stage_is_readable(spark):
    empty = spark.createDataFrame([], "p string, n int")
    out = stage(empty, "test-empty", ["p"])
    assert out.count() == 0 and out.columns == ["p", "n"]


def test_run_concurrently_keeps_order_and_raises():
    assert run_concurrently([lambda i=i: i * i for i in range(6)]) == [0, 1, 4, 9, 16, 25]

    def fail():
        raise ValueError("boom")

    with pytest.raises(ValueError):
        run_concurrently([lambda: 1, fail, lambda: 3])
