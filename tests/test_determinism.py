"""Results do not depend on how many shuffle partitions a run uses."""

from __future__ import annotations

import pytest

from tryline import jobs


@pytest.mark.parametrize("name", ["event_gaps", "win_probability_batch", "recent_form", "rating_points"])
def test_same_result_for_any_partitioning(spark, sf_small, name):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in getattr(jobs, name)(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
