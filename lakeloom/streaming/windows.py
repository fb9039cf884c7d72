"""Tumbling event-time windows that give the same results in streaming and batch mode."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.plans.lineage import materialize


def window_end(event_time: Column, window_size: timedelta) -> Column:
    """Return the exclusive end of the tumbling window that contains ``event_time``."""
    epoch_secs = F.unix_seconds(event_time)
    window_secs = int(window_size.total_seconds())
    return F.timestamp_seconds(
        epoch_secs - F.pmod(epoch_secs, F.lit(window_secs)) + window_secs
    )


def aggregate_closed_windows(
    events: DataFrame,
    time_col: str,
    window_size: timedelta,
    watermark_delay: timedelta,
    keys: Sequence[Column | str],
    measures: Sequence[Column],
) -> DataFrame:
    """Return ``window_start``, ``window_end``, keys and measures for every closed window.

    A window closes once an event at least ``watermark_delay`` past its end has been seen. In
    streaming mode it is then emitted, its state is evicted, and late events are dropped. Batch
    input is treated as a stream whose events are all available up front, so none of them is late.
    """
    events = events.where(F.col(time_col).isNotNull())
    window = F.window(time_col, _format_interval(window_size))
    if events.isStreaming:
        watermarked = events.withWatermark(time_col, _format_interval(watermark_delay))
        windows = watermarked.groupBy(window, *keys).agg(*measures)
    else:
        # Take the maximum event time from the aggregated windows to avoid rescanning the events.
        aggregated = materialize(
            events.groupBy(window, *keys).agg(*measures, F.max(time_col).alias("_last"))
        )
        watermark = aggregated.agg(F.max("_last") - watermark_delay).scalar()
        windows = aggregated.where(F.col("window.end") <= watermark).drop("_last")
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return windows.select(*bounds, "*").drop("window")


def _format_interval(duration: timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"
