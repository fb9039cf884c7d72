"""DataFrame metrics collected during an action, without an extra pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to ``rows`` and return the DataFrame and its observation.

    Read the metrics from ``Observation.get`` after the first action. Write or materialize the
    DataFrame directly: if another shuffle follows, a retried task would be counted twice.
    """
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in metrics.items())
    return rows.observe(observation, *metric_exprs), observation
