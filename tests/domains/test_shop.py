import os
from datetime import date

from lakeloom.shop import files, jobs, kpis
from lakeloom.shop.schemas import DATASETS, ORDERS
from lakeloom.shop.validation import StagingArea, run_validation_job
from lakeloom.sources.tables import BatchTable
from tests.support import (
    crashing,
    make_lines_df,
    collect_rows,
    collect_values,
    write_text,
)

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
ORDER_HEADER = "order_id,user_id,status,created_at,num_of_item"
ITEM_HEADER = "id,order_id,user_id,product_id,sale_price,created_at"
PRODUCT_HEADER = "id,category,sku,cost,name,retail_price,department"


def test_preaggregated_sales_match_totals_of_fanned_out_order_lines(spark):
    returned_order = "1,7,Returned,2024-06-03 10:00:00 UTC,2"
    other_orders = (
        "2,8,returned,2024-06-03 11:00:00,1",
        "3,8,Sent,2024-06-03 11:00:00.5 UTC,1",
    )
    items = (
        "1,1,7,5,10",
        "2,1,7,5,20",
        "3,2,8,5,",
        "4,2,8,6,4",
        "5,3,8,5,99",
        "6,404,8,5,99",
    )
    input_files = {
        "new/orders/a.csv": [
            ORDER_HEADER,
            returned_order,
            returned_order,
            *other_orders,
        ],
        "new/order_items/a.csv": [ITEM_HEADER, *items],
        "new/products/a.csv": [PRODUCT_HEADER, "5,Boots", "6,"],
    }
    validated = files.ValidatedFiles.of(make_lines_df(spark, input_files))
    orders, items, products = map(validated.admitted_records, DATASETS)
    sales = kpis.aggregate_sales(kpis.with_order_date(orders), items, products)

    assert collect_values(kpis.order_lines(orders, items, products), "item_id") == [
        1,
        1,
        2,
        2,
        3,
        4,
        5,
    ]
    assert collect_rows(kpis.category_wise_summary(sales)) == [
        (MONDAY, "Boots", 120.0, 15.0, 0.5)
    ]
    assert collect_rows(kpis.daily_order_summary(sales)) == [
        (MONDAY, 2, 124.0, 10, 0.5, 2)
    ]
    assert kpis.count_undated_order_lines(sales) == 1


def test_rejected_file_is_quarantined_in_full_and_each_replacement_is_validated(
    spark, tmp_path
):
    def validate_order_files():
        return run_validation_job(spark, f"{tmp_path}/in", f"{tmp_path}/ready")[
            "orders"
        ]

    staging = StagingArea(spark, f"{tmp_path}/ready")
    invalid_file = tmp_path / "in/new/orders/b.csv"
    write_text(tmp_path / "in/new/orders/a.csv", ORDER_HEADER, "1,7,Sent,junk,1")
    write_text(tmp_path / "in/new/orders/c.CSV", ORDER_HEADER, "9,7,Sent,,1")
    write_text(invalid_file, ORDER_HEADER, "2,7,Sent,,1", "3,7,Sent,,2.0")
    os.utime(invalid_file, (1000, 1000))
    assert (validate_order_files(), validate_order_files()) == (1, 0)
    rejected = collect_rows(staging.rejected_files.read(), "line_no", "bad_columns")
    assert rejected == [(line_no, "num_of_item") for line_no in (1, 2, 3)]

    write_text(invalid_file, ORDER_HEADER, "2,7,Sent,,1", "3,7,Sent,,2")
    assert validate_order_files() == 1
    assert collect_values(staging.records(ORDERS).read(), "order_id") == [1, 2, 3]
    assert collect_values(staging.report(), "admitted") == [True, True]

    write_text(invalid_file, ORDER_HEADER, "4,7,Sent,,1", "5,7,Sent,,2")
    assert (validate_order_files(), validate_order_files()) == (1, 0)
    assert collect_values(staging.records(ORDERS).read(), "order_id") == [1, 2, 3, 4, 5]


def test_kpi_job_waits_for_all_datasets_and_recomputes_dates_for_late_files(
    spark, tmp_path
):
    def run_job():
        return jobs.run_kpi_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    def read_daily_revenue():
        daily_kpis = jobs.daily_table(spark, f"{tmp_path}/out").read()
        return collect_rows(daily_kpis, "order_date", "total_revenue")

    orders = (
        "1,7,Sent,2024-06-03 10:00:00,1",
        "2,7,Sent,2024-06-04 10:00:00,1",
        "3,7,Sent,junk,1",
    )
    write_text(tmp_path / "in/new/orders/a.csv", ORDER_HEADER, *orders)
    items = "1,1,7,5,10", "2,1,7,6,3", "3,2,7,5,20", "4,3,7,5,99"
    write_text(tmp_path / "in/new/order_items/a.csv", ITEM_HEADER, *items)
    assert not run_job().updated

    write_text(tmp_path / "in/new/products/a.csv", PRODUCT_HEADER, "5,Boots")
    assert run_job().undated_matches == 1
    assert read_daily_revenue() == [(MONDAY, 10.0), (TUESDAY, 20.0)]

    write_text(tmp_path / "in/new/products/b.csv", PRODUCT_HEADER, "6,Socks")
    with crashing(
        BatchTable, "write", lambda table, *_: table.path.endswith("retired_files")
    ):
        run_job()
    assert (run_job().updated, run_job().updated) == (True, False)
    assert read_daily_revenue() == [(MONDAY, 13.0), (TUESDAY, 20.0)]
    categories = jobs.category_table(spark, f"{tmp_path}/out").read()
    assert collect_values(categories, "category") == ["Boots", "Boots", "Socks"]


def test_daily_readiness_requires_valid_file_for_every_dataset(spark):
    input_files = {
        "new/orders/a.csv": [ORDER_HEADER],
        "new/orders/b.csv": [None],
        "new/order_items/a.csv": [ITEM_HEADER],
        "new/products/a.csv": [PRODUCT_HEADER],
        "new/orders/next day.csv.tmp": [ORDER_HEADER],
        "archived/a.csv": [ORDER_HEADER],
    }
    first_day = date(2024, 6, 1)
    second_day = date(2024, 6, 2)
    assert collect_rows(files.check_readiness(make_lines_df(spark, input_files))) == [
        (first_day, "order_items", 1, 1, 1, True),
        (first_day, "orders", 2, 1, 1, True),
        (first_day, "products", 1, 1, 1, True),
        (second_day, "order_items", 0, 0, 0, False),
        (second_day, "orders", 1, 1, 0, False),
        (second_day, "products", 0, 0, 0, False),
    ]


def test_reads_only_latest_file_even_if_empty(spark):
    input_files = {
        "new/orders/z.csv": [ORDER_HEADER, "1"],
        "new/orders/a.tmp": ["x,order_id", 'x,"2"', "", "y"],
        "new/products/a.csv": [PRODUCT_HEADER, "5"],
        "new/products/b.csv": [None],
    }
    latest = files.get_latest_file_records(make_lines_df(spark, input_files))
    assert collect_rows(latest, "file_path", "line_no", "record_key") == [
        ("new/orders/a.tmp", 2, "2"),
        ("new/orders/a.tmp", 4, None),
    ]


def test_upsert_keeps_latest_record_regardless_of_file_load_order(spark, tmp_path):
    input_files = {
        "new/orders/old.csv": [ORDER_HEADER, "1,7,Paid,,1", "2,7,Paid,,1"],
        "new/orders/new.csv": [ORDER_HEADER, "1,7,Sent,,1", "1,7,,,1"],
        "new/orders/newest but faulty.csv": [ORDER_HEADER, "2,7,Lost,,1", "x"],
    }
    lines = make_lines_df(spark, input_files)
    for path_fragment in ("/new", "/old"):
        orders_table = jobs.upsert_latest_orders(
            lines.where(lines.file_path.contains(path_fragment)), str(tmp_path)
        )
    assert collect_rows(orders_table.read(), "order_id", "status") == [
        (1, None),
        (2, "Paid"),
    ]


def test_quarantined_item_keeps_raw_line(spark, tmp_path):
    lines = make_lines_df(
        spark, {"new/order_items/a.csv": [ITEM_HEADER, "1,1,7,5,10", "2,1,guest,5,"]}
    )
    jobs.convert_items(lines, str(tmp_path))
    assert collect_values(spark.read.parquet(f"{tmp_path}/accepted"), "sale_price") == [
        10.0
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_rows(quarantine, "line_text", "rejected_for") == [
        ("2,1,guest,5,", "user_id")
    ]
