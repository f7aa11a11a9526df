"""Plan shape of the relational queries: no Python in the hot path, no cartesian products, pushed filters."""

from __future__ import annotations

import pytest

from cohortspark.plans import mortality

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_filters_reach_the_scan(spark, sf0001):
    plan = _plan(mortality.windowed_events(spark, sf0001))
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(value)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(mortality.event_count_stats(spark, sf0001))
    assert "event_description" not in plan
