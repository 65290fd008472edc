"""Plan shape: the jobs stay in the JVM and avoid whole-table single-task windows."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import drift

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> int:
    """Window specs whose first argument is a sort key or the frame: no partition keys."""
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return sum(1 for f in firsts
               if " ASC" in f or " DESC" in f or f.startswith("specifiedwindowframe"))


def test_category_shares_do_not_gather_a_column_in_one_task(spark, small_dir):
    plan = drift.categorical_psi(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    assert "Window" not in plan.toString()
