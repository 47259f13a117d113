"""Plan checks: the batch jobs stay JVM-side and read only what they use."""

from __future__ import annotations

import pytest

from tryline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["live_event_facts", "event_gaps", "latest_game_odds", "win_probability_batch", "head_to_head"]
)
def test_no_python_in_plan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_live_facts_scan_is_pruned(spark, sf_small):
    plan = _plan(jobs.live_event_facts(spark, sf_small))
    # The wall clock of arrival is used, the player names are not.
    assert "fullname" not in plan
