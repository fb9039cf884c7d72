"""Physical plan inspection, to catch scalability problems before running on large data."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# Regexes for plan nodes that scale poorly, keyed by a description of the problem.
PLAN_ANTIPATTERNS = {
    "joins without a key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "runs Python row by row": r"BatchEvalPython",
    "squeezes all rows into one task": r"Coalesce 1\b",
}


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def scale_hazards(plan: DataFrame | str) -> list[str]:
    """Return the :data:`PLAN_ANTIPATTERNS` found in a plan string or a DataFrame's plan."""
    plan_text = plan if isinstance(plan, str) else get_plan_text(plan)
    return [
        description
        for description, pattern in PLAN_ANTIPATTERNS.items()
        if re.search(pattern, plan_text)
    ]
