from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from lakeloom.apartments import reports, star
from lakeloom.apartments.schemas import (
    ATTRIBUTE_SCHEMA,
    ATTRIBUTES,
    LISTING_SCHEMA,
    LISTINGS,
    VIEWING_SCHEMA,
    VIEWINGS,
)
from lakeloom.apartments.warehouse import FACT_TABLE, Warehouse, run_warehouse_job
from lakeloom.sources.partitions import by_id_block
from lakeloom.sources.positions import LoadPositionTable
from tests.support import (
    at,
    crashing,
    list_data_files,
    collect_rows,
    table,
    collect_values,
)


def june_timestamp(day):
    return at(f"2024-06-{day:02} 00:00:00")


def listing(listing_id, price, modified_at):
    return listing_id, "Flat", None, Decimal(price), "EUR", None, True, modified_at


def make_sources(spark, listings, viewings):
    return {
        LISTINGS.name: table(spark, LISTING_SCHEMA, *listings),
        ATTRIBUTES.name: table(
            spark, ATTRIBUTE_SCHEMA, *((row[0], "flat") for row in listings)
        ),
        VIEWINGS.name: table(spark, VIEWINGS.schema, *viewings).drop("snapshot_date"),
    }


def test_load_is_exactly_once_when_final_position_save_fails(spark, tmp_path):
    listings = [listing(1, 100, june_timestamp(1)), listing(2, 200, june_timestamp(1))]
    viewings = [
        (7, 1, june_timestamp(2), "N"),
        (7, 1, june_timestamp(2), "Y"),
        (8, 1, june_timestamp(2), "Y"),
        (None, 1, june_timestamp(3), "Y"),
        (8, 1, june_timestamp(4), ""),
        (9, 404, june_timestamp(4), "N"),
    ]
    run_warehouse_job(
        spark,
        make_sources(spark, listings, viewings),
        str(tmp_path),
        june_timestamp(10),
    )

    # Listing 2 is deleted, listing 1's price increases, and user 5's viewing arrives late.
    viewings += [
        (5, 1, june_timestamp(3), "Y"),
        (6, 1, june_timestamp(12), None),
        (None, 1, june_timestamp(12), "N"),
    ]
    updated_sources = make_sources(
        spark, [listing(1, 150, june_timestamp(11))], viewings
    )
    with crashing(
        LoadPositionTable, "save", lambda _, position: position.table_name == FACT_TABLE
    ):
        run_warehouse_job(spark, updated_sources, str(tmp_path), june_timestamp(20))
    for _ in range(2):
        run_warehouse_job(spark, updated_sources, str(tmp_path), june_timestamp(20))

    fact = spark.table(f"processed_zone.{FACT_TABLE}")
    assert collect_rows(
        fact, "viewing_id", "user_id", "viewed_at", "is_wishlisted", "price"
    ) == [
        (1, 7, june_timestamp(2), True, 100),
        (2, 8, june_timestamp(4), False, 150),
        (3, 6, june_timestamp(12), None, 150),
    ]
    assert collect_rows(
        spark.table("processed_zone.rejected_viewings"), "viewed_at", "reason"
    ) == [
        (june_timestamp(2), "key_collision"),
        (june_timestamp(3), "no_user"),
        (june_timestamp(12), "no_user"),
    ]
    assert collect_values(spark.table("processed_zone.dim_users"), "user_id") == [
        6,
        7,
        8,
        9,
    ]
    assert collect_values(
        spark.table("processed_zone.dim_apartments"), "apartment_id"
    ) == [1, 2]
    modified_timestamps = collect_rows(
        spark.table("raw_zone.apartments"), "id", "last_modified_timestamp"
    )
    assert modified_timestamps == [(1, june_timestamp(20)), (2, june_timestamp(10))]


def test_later_retry_does_not_duplicate_viewings_with_null_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    sources = make_sources(
        spark,
        [],
        [(7, 1, june_timestamp(2)), *[(7, None, june_timestamp(2))] * 2, (7, 1, None)],
    )
    with crashing(LoadPositionTable, "save"):
        warehouse.load_viewings(sources[VIEWINGS.name], june_timestamp(10))
    warehouse.load_viewings(sources[VIEWINGS.name], june_timestamp(11))
    assert collect_rows(warehouse.viewings.read().drop("loaded_at")) == collect_rows(
        sources[VIEWINGS.name]
    )


def test_lookback_loads_late_viewings_into_fact_table(spark, tmp_path):
    listings = [listing(1, 100, june_timestamp(1))]
    viewings = [(7, 1, june_timestamp(9))]
    for load_day, late_viewings in (
        (10, []),
        (20, [(5, 1, june_timestamp(7)), (6, 1, june_timestamp(8))]),
    ):
        sources = make_sources(spark, listings, viewings + late_viewings)
        warehouse = run_warehouse_job(
            spark, sources, str(tmp_path), june_timestamp(load_day), timedelta(2)
        )
    assert collect_rows(warehouse.fact.read(), "viewing_id", "user_id") == [
        (1, 7),
        (2, 6),
    ]


def test_lookback_keeps_max_row_per_key_and_recovers_rows_with_null_keys(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), timedelta(2))
    viewings = [
        (7, 1, june_timestamp(9), "Y"),
        (8, 1, june_timestamp(9), "N"),
        (None, 1, june_timestamp(9), "Y"),
    ]
    late_viewings = [
        (7, 1, june_timestamp(9), "N"),
        (8, 1, june_timestamp(9), "Y"),
        (None, 1, june_timestamp(9), "Y"),
        (5, None, june_timestamp(8)),
    ]
    for load_day, rows in (
        (10, viewings),
        (20, viewings[2:] + late_viewings),
        (30, viewings + late_viewings),
    ):
        warehouse.load_viewings(
            make_sources(spark, [], rows)[VIEWINGS.name], june_timestamp(load_day)
        )
        stored_rows = collect_rows(
            warehouse.viewings.read(), "user_id", "is_wishlisted"
        )
        assert load_day == 10 or stored_rows == [
            (None, "Y"),
            (None, "Y"),
            (5, None),
            (7, "Y"),
            (8, "Y"),
        ]


def test_incremental_load_skips_unchanged_partitions(spark, tmp_path):
    def run_load(load_day, listings, viewings):
        existing_files = list_data_files(tmp_path)
        sources = make_sources(spark, listings, viewings)
        by_id = partial(by_id_block, ids_per_block=1)
        run_warehouse_job(
            spark, sources, str(tmp_path), june_timestamp(load_day), by_id=by_id
        )
        new_path_parts = (
            name.split("/") for name in list_data_files(tmp_path) - existing_files
        )
        return {
            "/".join(parts[1:3])
            for parts in new_path_parts
            if "partition_block" in parts[2]
        }

    listings = [listing(1, 100, june_timestamp(1)), listing(2, 200, june_timestamp(1))]
    viewings = [(7, 1, june_timestamp(2)), (7, 2, june_timestamp(3))]
    run_load(10, listings, viewings)
    # Corrupt an old fact partition to verify that it is not scanned when computing the next ID.
    for path in tmp_path.glob(f"processed_zone/{FACT_TABLE}/*=2024-06-02/*/part-*"):
        path.write_bytes(b"unreadable")
    repriced_listings = [listing(1, 150, june_timestamp(11)), listings[1]]
    assert run_load(20, repriced_listings, viewings) == {"apartments/partition_block=1"}
    assert run_load(
        30,
        [listing(3, 300, june_timestamp(21))],
        [*viewings, (7, 3, june_timestamp(22))],
    ) == {
        f"{name}/partition_block=3"
        for name in (LISTINGS.name, ATTRIBUTES.name, "dim_apartments")
    }
    latest_partition = spark.table(f"processed_zone.{FACT_TABLE}").where(
        "partition_day = '2024-06-22'"
    )
    assert collect_values(latest_partition, "viewing_id") == [3]


def test_rebuild_fact_keeps_simultaneous_viewers_and_max_row_per_key(spark):
    viewings = [
        (8, 1, june_timestamp(2), "y", "call"),
        (8, 1, june_timestamp(2), "Y", "visit"),
        (7, 1, june_timestamp(2)),
    ]
    viewings += [
        (None, 1, june_timestamp(2)),
        (7, 1, at("1969-12-31 00:00:00")),
        (7, 404, june_timestamp(2)),
    ]
    listings, attributes, _ = make_sources(spark, [listing(1, 100, None)], []).values()
    fact = star.rebuild_fact(
        table(spark, VIEWING_SCHEMA, *viewings), listings, attributes
    )
    assert collect_rows(
        fact, "viewing_id", "user_id", "is_wishlisted", "call_to_action"
    ) == [
        (1, 7, None, None),
        (2, 8, False, "call"),
    ]


def test_viewings_at_or_before_high_watermark_are_reported_as_missed(spark):
    def make_viewing(user_id, viewed_at, load_day):
        return user_id, 1, viewed_at, None, None, date(2024, 6, load_day)

    rows = (
        make_viewing(1, june_timestamp(9), 10),
        make_viewing(2, june_timestamp(9), 20),
        make_viewing(3, june_timestamp(7), 20),
        make_viewing(4, None, 20),
    )
    missed_viewings = reports.find_missed_viewings(
        table(spark, VIEWINGS.schema, *rows, make_viewing(5, june_timestamp(11), 20))
    )
    recovered_by_user = dict(
        collect_rows(missed_viewings, "user_id", "recovered_by_lookback")
    )
    assert recovered_by_user == {2: True, 3: False, 4: False}
