"""Landing paths and schemas for the shop's three datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.labels import first_matching_label
from lakeloom.operators.validation import FieldType
from lakeloom.sources.datasets import Dataset
from lakeloom.sources.text_files import LINES_SCHEMA

LANDED_LINES = Dataset("shop_file_lines", LINES_SCHEMA, spread_by="line_no")

INTEGER = FieldType.INTEGER
NUMBER = FieldType.NUMBER
TEXT = FieldType.TEXT
# Columns identifying a record's source, in the sort order used to determine the latest record.
PROVENANCE_COLUMNS = ("modified_at", "file_path", "line_no")

VALIDATION_RESULT_SCHEMA = (
    "file_path string, dataset string, data_rows bigint, missing_columns string, "
    "bad_columns string, admitted boolean, modified_at timestamp"
)


@dataclass(frozen=True)
class ShopDataset:
    """A dataset whose files land under ``new/<name>/``, with its required and optional columns."""

    name: str
    key: str
    required: Mapping[str, FieldType]
    optional: tuple[str, ...]

    @property
    def columns(self) -> dict[str, FieldType]:
        return {**self.required, **dict.fromkeys(self.optional, TEXT)}

    @property
    def numbers(self) -> dict[str, FieldType]:
        """The numeric columns and their types."""
        return {
            name: field_type
            for name, field_type in self.required.items()
            if field_type is not TEXT
        }

    @property
    def schema(self) -> str:
        """The DDL schema of the typed records, including the provenance columns."""
        fields = ", ".join(
            f"{name} {field_type.value}" for name, field_type in self.columns.items()
        )
        return f"{fields}, modified_at timestamp, file_path string, line_no bigint"

    def owns_file(self) -> Column:
        return F.col("file_path").startswith(f"new/{self.name}/")


ORDERS = ShopDataset(
    "orders",
    key="order_id",
    required={
        "order_id": INTEGER,
        "user_id": INTEGER,
        "status": TEXT,
        "created_at": TEXT,
        "num_of_item": INTEGER,
    },
    optional=("channel",),
)
ORDER_ITEMS = ShopDataset(
    "order_items",
    key="id",
    required={
        "id": INTEGER,
        "order_id": INTEGER,
        "user_id": INTEGER,
        "product_id": INTEGER,
        "created_at": TEXT,
        "sale_price": NUMBER,
    },
    optional=("status", "gift_wrap"),
)
PRODUCTS = ShopDataset(
    "products",
    key="id",
    required={
        "id": INTEGER,
        "sku": TEXT,
        "cost": NUMBER,
        "category": TEXT,
        "name": TEXT,
        "retail_price": NUMBER,
        "department": TEXT,
    },
    optional=("brand",),
)
DATASETS = (ORDERS, ORDER_ITEMS, PRODUCTS)


def is_csv() -> Column:
    return F.col("file_path").endswith(".csv")


def has_dataset() -> Column:
    """Check whether ``file_path`` belongs to any dataset. Supports predicate pushdown."""
    return reduce(or_, (dataset.owns_file() for dataset in DATASETS))


def dataset_name() -> Column:
    """Return the name of the dataset that ``file_path`` belongs to, or null if there is none."""
    return first_matching_label(
        {dataset.name: dataset.owns_file() for dataset in DATASETS}
    )
