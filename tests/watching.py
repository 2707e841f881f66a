"""Helpers for capturing a job's physical plans, including those of intermediate actions."""

import functools
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import get_physical_plan

PYTHON_OPERATORS = ("EvalPython", "InPandas", "InArrow", "PythonUDTF")
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")

_ACTIONS = {
    DataFrameWriter: ("parquet", "json", "csv", "text", "jdbc", "save"),
    DataFrame: ("collect", "count", "isEmpty", "persist", "toArrow"),
}


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame that any thread writes, persists, counts or collects in this context."""
    plans, lock = [], threading.Lock()

    def capture_plan(action):
        @functools.wraps(action)
        def wrapper(target, *args, **kwargs):
            plan = get_physical_plan(
                target._df
                if isinstance(target, DataFrameWriter)
                else target.select("*")
            )
            with lock:
                plans.append(plan)
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in _ACTIONS.items():
            for method_name in method_names:
                patch.setattr(cls, method_name, capture_plan(getattr(cls, method_name)))
        yield plans
