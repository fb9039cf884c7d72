"""Test reports against hand-computed results on small inputs covering ties, nulls and limits."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lakeloom.apartments import reports as apartments
from lakeloom.apartments.schemas import ATTRIBUTES, LISTINGS, VIEWINGS
from lakeloom.coverage.measures import GPS_PRECISION, STATUS_COUNT
from lakeloom.coverage.readings import RECORDS
from lakeloom.music import rankings
from lakeloom.rentals import metrics
from lakeloom.rentals import reports as rentals
from lakeloom.rentals.schemas import RENTALS
from lakeloom.shop.kpis import return_rate_alerts
from lakeloom.sources.datasets import create_small_dataframe
from lakeloom.taxi import reports as taxi
from lakeloom.taxi.trips import TRIP_SCHEMA
from lakeloom.web import reports as web
from lakeloom.web.events import EVENT_COLUMNS, EVENT_TEXT_SCHEMA
from tests.support import at, collect_rows, table

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
TEN = at("2024-06-03 10:00:00")
ELEVEN = at("2024-06-03 11:00:00")


def make_partial_table(spark, schema, columns, *rows):
    return create_small_dataframe(
        spark, [dict(zip(columns.split(), row)) for row in rows], schema
    )


def test_top_genres_counts_duplicate_song_rows_and_keeps_ties(spark):
    listens = {"a": 5, "b": 9, "c": 8, "d": 7, "e": 6, "f": 6, "g": 5, "unlisted": 99}
    track_days = [(track, MONDAY, count) for track, count in listens.items()] + [
        ("g", None, 99)
    ]
    song_rows = [(track, track.upper()) for track in "aabcdefg"] + [("b", None)]
    songs = table(spark, "track_id string, track_genre string", *song_rows)
    result = rankings.top_genres(
        table(spark, rankings.TRACK_DAY_SCHEMA, *track_days), songs
    )
    assert collect_rows(result, "genre_rank", "track_genre", "total_listens") == [
        *[(1, "A", 10), (2, "B", 9), (3, "C", 8), (4, "D", 7), (5, "E", 6), (5, "F", 6)]
    ]


def test_viewing_key_conflicts_count_rows_distinct_viewers_and_versions(spark):
    viewings = [
        *[(7, 1, TEN, "Y")] * 2,
        *[(7, 2, TEN, "Y"), (8, 2, TEN, "Y"), (None, 2, TEN, "Y")],
        *[(7, 3, TEN, ""), (7, 3, TEN, None), (7, 3, ELEVEN, "Y")],
        *[(7, None, TEN), (7, 4, None)] * 2,
    ]
    result = apartments.find_key_conflicts(table(spark, VIEWINGS.schema, *viewings))
    assert collect_rows(result) == [
        (1, TEN, 2, 1, 1),
        (2, TEN, 3, 2, 3),
        (3, TEN, 2, 1, 2),
    ]


def test_engagement_uses_latest_snapshot_and_weights_prices_by_viewings(spark):
    prices = [(1, Decimal(50), "EUR", MONDAY), (1, Decimal(100), "EUR", TUESDAY)]
    prices += [
        (2, Decimal(400), "EUR", MONDAY),
        (3, None, "EUR", MONDAY),
        (4, None, None, MONDAY),
    ]
    cities = [(n, "Ulm", MONDAY) for n in (1, 2, 3, 5)] + [(4, None, MONDAY)]
    viewings = [
        (7, 1, None, "Y"),
        (7, 1, TEN, "y"),
        (8, 2, TEN),
        (None, 3, TEN),
        (7, 4),
        (7, 5),
    ]
    result = apartments.compute_engagement_by_city(
        make_partial_table(
            spark, LISTINGS.schema, "id price currency snapshot_date", *prices
        ),
        make_partial_table(
            spark, ATTRIBUTES.schema, "id cityname snapshot_date", *cities
        ),
        table(spark, VIEWINGS.schema, *viewings),
    )
    assert collect_rows(result) == [
        (None, None, None, 1, 1, 1, 0.0, None),
        (None, "Ulm", "EUR", 4, 2, 3, 0.25, 200.0),
    ]


def test_apartment_constraints_count_byte_length_null_and_uniqueness_violations(spark):
    titles = [("x" * 255,), ("é" * 128,), (None,)]
    viewings = [(7, 1, TEN, "Y")] * 3 + [(None, 1, TEN, "é")] * 2 + [(7, None, TEN, "")]
    result = apartments.build_constraint_report(
        make_partial_table(spark, LISTINGS.schema, "title", *titles),
        table(spark, ATTRIBUTES.schema),
        table(spark, VIEWINGS.schema, *viewings),
    )
    assert collect_rows(result.where("violations > 0")) == [
        ("apartment_viewings", "id", "not_null", 6, 1),
        ("apartment_viewings", "id,user_id,viewed_at", "unique", 6, 2),
        ("apartment_viewings", "is_wishlisted", "max_bytes", 6, 2),
        ("apartment_viewings", "user_id", "not_null", 6, 2),
        ("apartments", "title", "max_bytes", 3, 1),
    ]
    assert result.count() == 12


def test_rental_join_losses_distinguish_null_and_unmatched_keys_without_fan_out(spark):
    rows = [
        (1, 10, 5, 3.0),
        (1, 10, 5, -1.0),
        (None, 404, 5, None),
        (404, 10, None, 7.0),
    ]
    columns = "user_id vehicle_id pickup_location total_amount"
    result = metrics.join_losses(
        make_partial_table(spark, RENTALS.schema, columns, *rows),
        users=table(spark, "user_id bigint", (1,)),
        locations=table(spark, "location_id bigint", (5,), (5,), (None,)),
        vehicles=table(spark, "vehicle_id bigint", (10,), (10,)),
    )
    assert collect_rows(result) == [
        ("known", "known", "known", 2, 2.0),
        ("missing", "unknown", "known", 1, None),
        ("unknown", "known", "missing", 1, 7.0),
    ]


def test_revenue_trend_returns_latest_30_days_with_rentals(spark):
    daily_rows = [
        (at("2024-06-30") - timedelta(2 * n), n, n * 1.5 or None) for n in range(31)
    ]
    schema = (
        "rental_date_start timestamp, total_transactions bigint, total_revenue double"
    )
    result = rentals.revenue_trend(table(spark, schema, *reversed(daily_rows)))
    assert collect_rows(result) == [(n + 1, *daily_rows[n]) for n in range(30)]


def test_vehicle_types_rank_by_rounded_revenue_with_nulls_last(spark):
    schema = (
        "vehicle_type string, type_total_revenue double, type_total_transactions bigint, "
        "avg_rental_duration_by_type double"
    )
    rows = [
        ("Van", 10.001),
        ("bus", 10.004),
        (None, 10.0),
        ("Car", -5.0),
        ("Ark", None),
    ]
    result = rentals.vehicle_types_by_revenue(table(spark, schema, *reversed(rows)))
    assert [row[:3] for row in collect_rows(result)] == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]


def test_locations_by_volume_breaks_ties_by_id(spark):
    schema = (
        "location_id bigint, location_total_transactions bigint, location_total_revenue double, "
        "unique_vehicles_used_at_location bigint"
    )
    result = rentals.locations_by_volume(
        table(spark, schema, (10, 2, 9.0), (9, 2, 1.0), (11, 3))
    )
    assert collect_rows(result, "row_no", "location_id") == [(1, 11), (2, 9), (3, 10)]


def test_return_rate_alerts_only_when_category_exceeds_daily_rate(spark):
    sales = [
        ("Boots", 1, True),
        ("Boots", 1, False),
        ("Hats", 1, True),
        ("Hats", 2, None),
    ]
    sales += [(None, 3, True), ("Socks", 4, False)]
    schema = "order_date date, category string, order_id bigint, returned boolean"
    sales_df = table(
        spark, schema, *((MONDAY, *sale) for sale in sales), (None, "Socks", 5, True)
    )
    assert collect_rows(return_rate_alerts(sales_df)) == [
        (MONDAY, "Boots", 1, 1.0, 0.5)
    ]


@pytest.fixture
def trips(spark):
    return make_partial_table(
        spark,
        TRIP_SCHEMA,
        "status pickup_datetime fare tip trip_distance passenger_count",
        ("COMPLETED", ELEVEN, 10.0, 1.0, 2.0, 1.0),
        ("COMPLETED", at("2024-06-03 11:59:59"), 20.0, None, None, 2.0),
        ("COMPLETED", TEN, None, 0.5, 5.0),
        ("STARTED", TEN, 99.0),
        ("COMPLETED", at("2024-06-04 00:00:00")),
        ("COMPLETED", None, 99.0),
    )


def test_completed_trip_averages_ignore_nulls(trips):
    assert collect_rows(taxi.completed_trip_summary(trips)) == [
        (MONDAY, 3, 30.0, 1.5, 15.0, 7.0, 3.5, 3.0),
        (TUESDAY, 1, None, None, None, None, None, None),
    ]


def test_peak_pickup_hour_includes_open_trips_and_breaks_ties_by_earliest_hour(trips):
    assert collect_rows(taxi.peak_pickup_hour(trips)) == [
        (MONDAY, 10, 2, 4),
        (TUESDAY, 0, 1, 1),
    ]


def compute_dashboard(spark, measure, *readings):
    payloads = (
        json.dumps({"hour": time_of_day, **fields}) for time_of_day, fields in readings
    )
    rows = [
        (index, datetime(2024, 6, 3), payload) for index, payload in enumerate(payloads)
    ]
    return measure.latest(measure.compute(table(spark, RECORDS.schema, *rows), MONDAY))


def test_latest_precision_rounds_half_up_and_excludes_open_windows(spark):
    result = compute_dashboard(
        spark,
        GPS_PRECISION,
        ("10:00:00", {"provider": "gps", "precission": "1", "satellites": "n/a"}),
        ("10:01:59", {"provider": "gps", "precission": "1.01", "satellites": "4"}),
        ("10:02:00", {"provider": ""}),
        ("10:03:00", {"provider": "net", "precission": "-0.125"}),
        ("10:06:00", {"provider": "open"}),
    )
    assert [row[:4] for row in collect_rows(result)] == [
        (1, "net", -0.13, None),
        (2, None, None, None),
        (3, "gps", 1.01, 4.0),
    ]


def test_latest_status_counts_are_limited_to_ten_rows_even_within_one_window(spark):
    readings = [
        ("10:02:00", {"postal_code": code, "status": "0"})
        for code in [*"9876543211", None]
    ]
    readings += [("10:02:30", {"postal_code": "1"}), ("10:00:00", {"postal_code": "0"})]
    readings += [("10:06:00", {})]
    result = compute_dashboard(spark, STATUS_COUNT, *readings)
    assert collect_rows(result, "row_no", "postal_code", "status", "status_count") == [
        (1, "1", "0", 2),
        (2, "1", None, 1),
        *((n + 1, str(n), "0", 1) for n in range(2, 10)),
    ]


@pytest.fixture
def events(spark):
    return table(
        spark,
        "traffic_source_category string, is_mobile string, uri string, event_type string",
        *[("Social Media", "Yes", "/a", "view")] * 2,
        ("Social Media", "No", "/A", "view"),
        ("Email", "No", "/a", ""),
        ("Direct", "Yes", "", "view"),
    )


def test_traffic_breakdown_breaks_ties_by_category_name(events):
    expected = [(1, "Social Media", 3, 2), (2, "Direct", 1, 1), (3, "Email", 1, 0)]
    assert collect_rows(web.traffic_breakdown(events)) == expected


def test_device_segments_omit_segments_without_events(events):
    assert collect_rows(web.device_segments(events)) == [("No", 2), ("Yes", 3)]
    assert collect_rows(web.device_segments(events.where("uri = ''"))) == [("Yes", 1)]


def test_page_event_counts_are_case_sensitive_and_keep_empty_strings(events):
    expected = [("", "view", 1), ("/A", "view", 1), ("/a", "", 1), ("/a", "view", 2)]
    assert collect_rows(web.page_event_counts(events)) == expected


def test_web_constraints_check_byte_length_and_allow_empty_id(spark):
    edge_cases = [{"id": "41.0", "browser": "x" * 50}]
    edge_cases += [{"id": "9" * 19, "user_id": "-7", "browser": "é" * 26}]
    rows = [dict.fromkeys(EVENT_COLUMNS, "") | fields for fields in [*edge_cases, {}]]
    result = web.constraint_report(
        create_small_dataframe(spark, rows, EVENT_TEXT_SCHEMA)
    )
    violations = collect_rows(
        result.where("violations > 0"), "column_name", "rows_checked", "violations"
    )
    assert violations == [("browser", 3, 1), ("id", 3, 2)] and result.count() == 10
