import base64

from lakeloom.rentals import jobs, metrics, reports
from lakeloom.rentals.publishing import to_rental_records
from lakeloom.rentals.schemas import RENTALS, VEHICLE_SCHEMA
from tests.support import at, collect_rows, table, collect_values, write_text

HEADER = (
    "user_id,vehicle_id,pickup_location,rental_start_time,rental_end_time,total_amount"
)


def timestamp_at_hour(hour):
    return at(f"2024-06-03 {hour:02}:00:00")


def test_duplicate_location_and_vehicle_keys_fan_out_rentals(spark):
    rentals = table(
        spark,
        RENTALS.schema,
        ("a", 1, 10, 5, timestamp_at_hour(1), timestamp_at_hour(4), 30.0),
        ("b", 1, 11, 5, timestamp_at_hour(2), timestamp_at_hour(1), -6.0),
        ("c", 1, 11, 5, None, None, None),
        ("d", 1, 404, 5, timestamp_at_hour(1), timestamp_at_hour(2), 99.0),
        ("e", 1, 10, None, timestamp_at_hour(1), timestamp_at_hour(2), 99.0),
    )
    locations = table(spark, "location_id bigint", (5,), (5,), (None,))
    vehicles = table(spark, VEHICLE_SCHEMA, (10, "Van"), (10, None), (11, "Van"))
    assert collect_rows(
        metrics.location_performance_metrics(rentals, locations, vehicles)
    ) == [(5, 108.0, 8, 18.0, 30.0, -6.0, 2)]
    assert collect_rows(
        metrics.vehicle_performance_metrics(rentals, locations, vehicles)
    ) == [
        (None, 60.0, 2, 30.0, 30.0, 30.0, 3.0),
        ("Van", 48.0, 6, 12.0, 30.0, -6.0, 1.0),
    ]


def test_fleet_utilization_counts_overlapping_and_duplicate_rentals_once(spark):
    rentals = table(
        spark,
        RENTALS.schema,
        *[("a", 1, 10, 5, timestamp_at_hour(0), timestamp_at_hour(4))] * 2,
        ("b", 1, 10, 5, timestamp_at_hour(3), timestamp_at_hour(5)),
        ("c", 1, 11, 5, timestamp_at_hour(23), timestamp_at_hour(22)),
        ("d", 1, None, 5, timestamp_at_hour(19), timestamp_at_hour(20)),
    )
    vehicles = table(spark, VEHICLE_SCHEMA, (10, "Van"), (10, "Bus"), (11, "Van"))
    assert collect_rows(metrics.fleet_utilization(rentals, vehicles)) == [
        (10, 2, 5.0, 0.25),
        (11, 0, 0.0, 0.0),
    ]


def test_top_spenders_ranks_by_rounded_revenue_and_breaks_ties_by_id(spark):
    spending = table(
        spark,
        "user_id bigint, user_total_revenue double, total_user_transactions bigint, "
        "average_user_spending double",
        (1, None),
        (2, 0.3),
        (3, 0.1 + 0.2),
        (4, -1.0),
    )
    assert collect_rows(reports.top_spenders(spending), "row_no", "user_id") == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 1),
    ]


def test_published_rental_serializes_all_values_as_strings(spark):
    rental = 'é"1', 1, None, 5, at("2024-06-03 01:02:03.9"), None, 1234.5
    [(key, payload, data)] = collect_rows(
        to_rental_records(table(spark, RENTALS.schema, rental))
    )
    assert payload == (
        '{"transaction_id":"é\\"1","user_id":"1","vehicle_id":"","pickup_location":"5",'
        '"rental_start_time":"2024-06-03 01:02:03","rental_end_time":"","total_amount":"1234.50"}'
    )
    assert (key, base64.b64decode(data, validate=True).decode()) == ('é"1', payload)


def test_rerun_overwrites_catalog_tables(spark, tmp_path):
    write_text(tmp_path / "in/users/users.csv", "user_id,name", "1,Someone")
    write_text(
        tmp_path / "in/locations/locations.csv", "name,location_id", '"Quay, north",5'
    )
    write_text(
        tmp_path / "in/vehicles/vehicles.csv",
        "vehicle_id,vehicle_type",
        "10,Van",
        "x,Bus",
    )
    line = "1,10,5,2024-06-03 23:00:00,2024-06-04 00:30:00,20"
    for rentals in (
        [line] * 3,
        [line, '"1","10","5","","","2.5"', line.replace("1", "9", 1)],
    ):
        write_text(tmp_path / "in/rental_transactions/all.csv", HEADER, *rentals)
        jobs.run_transaction_job(spark, f"{tmp_path}/in", f"{tmp_path}/out", "lake")
    jobs.run_fleet_job(spark, f"{tmp_path}/in", f"{tmp_path}/out", "lake")

    assert collect_rows(spark.table("lake.transaction_metrics")) == [
        (timestamp_at_hour(0), at("2024-06-04 00:00:00"), 1, 20.0, 20.0, 1.5, 1.5, 1.5)
    ]
    assert collect_rows(spark.table("lake.user_metrics")) == [
        (1, 2, 22.5, 11.25, 1.5, 20.0, 2.5)
    ]
    locations = spark.table("lake.location_performance_metrics")
    vehicle_types = spark.table("lake.vehicle_performance_metrics")
    assert collect_values(locations, "location_total_revenue") == [42.5]
    assert collect_values(vehicle_types, "type_total_transactions") == [3]
    assert collect_rows(spark.table("lake.rejected_fleet_records")) == [
        ("vehicles/vehicles.csv", "x,Bus", "vehicle_id is no bigint")
    ]
    assert collect_rows(jobs.run_report_job(spark, f"{tmp_path}/out", "elsewhere")) == [
        ("locations_by_volume", 1, "5", 3, 42.5, 1.0),
        ("revenue_trend", 1, "2024-06-03", 1, 20.0, None),
        ("top_spenders", 1, "1", 2, 22.5, 11.25),
        ("vehicle_types_by_revenue", 1, "Van", 3, 42.5, 1.5),
    ]
