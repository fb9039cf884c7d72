"""The coverage monitor's three windowed aggregations and their dashboard reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.coverage.readings import (
    FIELD_TYPES,
    normalize_group_key,
    format_partition_hour,
    parse_readings,
)
from lakeloom.functions.numbers import round_half_away, to_number
from lakeloom.operators.ranking import top_k
from lakeloom.operators.sequences import (
    SLICE_COLUMN,
    with_preceding_max,
    with_quantile_slice,
)
from lakeloom.streaming.windows import aggregate_closed_windows, window_end

WINDOW_DURATION = timedelta(minutes=2)
WATERMARK_DELAY = timedelta(minutes=2)
DASHBOARD_ROWS = 10


@dataclass(frozen=True)
class WindowedAggregation:
    """An aggregation that averages or counts readings per window and group.

    ``keys`` are the grouping fields, from coarsest to finest; the output is partitioned by hour and
    the first key. ``means`` maps output columns to the fields to average, and ``decimals`` is the
    number of decimal places the dashboard shows for those averages.
    """

    name: str
    keys: tuple[str, ...]
    means: Mapping[str, str] = field(default_factory=dict)
    count: str | None = None
    decimals: int = 0

    @property
    def partition_by(self) -> tuple[str, str]:
        return "partition_hour", self.keys[0]

    @property
    def measure_types(self) -> dict[str, str]:
        return dict.fromkeys(self.means, "double") | (
            {self.count: "bigint"} if self.count else {}
        )

    @property
    def schema(self) -> str:
        column_types = {"window_start": "timestamp", "window_end": "timestamp"}
        column_types |= (
            dict.fromkeys([*self.keys, "partition_hour"], "string") | self.measure_types
        )
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def compute(self, records_df: DataFrame, event_date: date | None) -> DataFrame:
        """Aggregate streaming or batch records and return the closed windows."""
        readings_df = parse_readings(
            records_df, event_date, [*self.keys, *self.means.values()]
        )
        agg_exprs = [F.count("*").alias(self.count)] if self.count else []
        for name, source in self.means.items():
            value = (
                F.col(source)
                if FIELD_TYPES[source] == "double"
                else to_number(F.col(source))
            )
            agg_exprs.append(F.avg(value).alias(name))
        group_keys = [normalize_group_key(key) for key in self.keys]
        windows_df = aggregate_closed_windows(
            readings_df,
            "event_time",
            WINDOW_DURATION,
            WATERMARK_DELAY,
            group_keys,
            agg_exprs,
        )
        hour = format_partition_hour("window_start")
        return windows_df.select(
            "window_start", "window_end", *self.keys, hour, *self.measure_types
        )

    def latest(self, windows_df: DataFrame, limit: int = DASHBOARD_ROWS) -> DataFrame:
        """Return the latest ``limit`` rows for the dashboard, with averages rounded."""
        rounded_means = {
            name: round_half_away(F.col(name), self.decimals) for name in self.means
        }
        *area_keys, label_key = self.keys
        report_df = windows_df.withColumns(rounded_means).select(
            label_key,
            *self.measure_types,
            "partition_hour",
            *area_keys,
            "window_start",
            "window_end",
        )
        return top_k(
            report_df,
            [F.desc("window_start"), *map(F.asc_nulls_last, self.keys)],
            limit,
        )


SIGNAL_STRENGTH = WindowedAggregation(
    "signal_strength_by_operator",
    ("postal_code", "operator"),
    {"average_signal": "signal"},
)
GPS_PRECISION = WindowedAggregation(
    "gps_precision_by_provider",
    ("provider",),
    {"average_precision": "precission", "average_satellites": "satellites"},
    decimals=2,
)
STATUS_COUNT = WindowedAggregation(
    "status_count", ("postal_code", "status"), count="status_count"
)
OUTPUTS = (SIGNAL_STRENGTH, GPS_PRECISION, STATUS_COUNT)


def find_late_records(
    records_df: DataFrame,
    event_date: date | None,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return the readings that would be dropped if the watermark advanced after every record.

    In practice it only advances per micro-batch, so this is an upper bound on the data dropped with
    the given ``watermark_delay``.
    """
    sliced_df = with_quantile_slice(records_df, "sequence_no")
    event_times_df = parse_readings(sliced_df, event_date, []).select(
        SLICE_COLUMN, "sequence_no", "event_time"
    )
    preceding_max_df = with_preceding_max(
        event_times_df, "event_time", "sequence_no", "latest_seen"
    )
    watermark = F.col("latest_seen") - watermark_delay
    return preceding_max_df.select(
        "sequence_no",
        "event_time",
        window_end(F.col("event_time"), WINDOW_DURATION).alias("window_end"),
        watermark.alias("watermark_time"),
        (F.unix_seconds(watermark) - F.unix_seconds("event_time")).alias(
            "seconds_behind"
        ),
    ).where(F.col("window_end") <= F.col("watermark_time"))
