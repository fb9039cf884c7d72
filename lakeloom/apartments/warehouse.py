"""Load the source tables into the warehouse's raw zone, and from there into a star schema.

Every step is an idempotent merge that saves its load position (watermark) only on success, so a
failed load can simply be rerun. A rerun with the same load time skips the completed steps; with a
later load time, each step resumes from its saved position.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.apartments import schemas, star
from lakeloom.apartments.schemas import ATTRIBUTES, LISTINGS, VIEWINGS
from lakeloom.clock import EPOCH, utc_or_now
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.operators.merges import insert_missing, merge_with_ids, put_latest
from lakeloom.operators.projections import all_not_null, union_by_name
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.lineage import cached
from lakeloom.session import configure
from lakeloom.sources.csv_files import load_csv
from lakeloom.sources.datasets import parse_schema
from lakeloom.sources.extracts import rows_after, take_extract
from lakeloom.sources.partitions import Partitioning, by_day, by_id_block, by_month
from lakeloom.sources.positions import LoadPosition, LoadPositionTable
from lakeloom.sources.tables import KeyedTable

log = logging.getLogger(__name__)

FACT_TABLE = "fact_apartment_viewings"


def run_warehouse_job(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    output_dir: str,
    load_time: datetime | None = None,
    lookback: timedelta = timedelta(0),
    by_id: Callable[[str], Partitioning] = by_id_block,
) -> Warehouse:
    """Run one end-to-end load of the apartment warehouse from its three source tables.

    ``sources`` maps table names to DataFrames. Both zones and their typed tables are created in the
    catalog if absent, so they can be queried as ``raw_zone.<name>`` and ``processed_zone.<name>``.
    """
    load_time = utc_or_now(load_time)
    warehouse = Warehouse(spark, output_dir, lookback, by_id=by_id, in_catalog=True)
    run_concurrently(
        spark,
        lambda: warehouse.load_listings(sources[LISTINGS.name], load_time),
        lambda: warehouse.load_attributes(sources[ATTRIBUTES.name], load_time),
        lambda: warehouse.load_viewings(sources[VIEWINGS.name], load_time),
    )
    warehouse.load_star_schema(load_time)
    return warehouse


class _Extract(NamedTuple):
    """Rows extracted from a source table, with the load positions before and after extraction."""

    rows: DataFrame
    stored: LoadPosition
    reached: LoadPosition


class Warehouse:
    """The warehouse tables under ``root`` and the load steps that update them.

    ``lookback`` reprocesses that interval before each watermark to pick up late-arriving rows; fact
    rows in that interval are updated with current prices. ``land_extracts`` stages each extract as
    CSV first, so a live database is read only once. It can be disabled for file sources, which do
    not change during a load. ``by_id`` partitions the tables keyed by an id; for scattered updates,
    pass :func:`by_id_block` with smaller blocks or more partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback: timedelta = timedelta(0),
        land_extracts: bool = True,
        by_id: Callable[[str], Partitioning] = by_id_block,
        in_catalog: bool = False,
    ):
        self.spark = configure(spark)
        self.root = root
        self.lookback = lookback
        self.land_extracts = land_extracts

        def create_table(
            zone: str,
            name: str,
            schema: str,
            keys: Sequence[str],
            partitioning: Partitioning | None = None,
            tracked_column: str | None = None,
        ) -> KeyedTable:
            path = f"{root}/{zone}/{name}"
            qualified_name = f"{zone}.{name}" if in_catalog else None
            table = KeyedTable(
                spark,
                path,
                schema,
                keys,
                partitioning or by_id(keys[0]),
                qualified_name,
                tracked_column,
            )
            table.declare()
            return table

        create_raw = partial(create_table, "raw_zone")
        create_processed = partial(create_table, "processed_zone")
        daily_partitioning = by_day("viewed_at")
        self.listings = create_raw(LISTINGS.name, schemas.LISTING_SCHEMA, ["id"])
        self.attributes = create_raw(
            ATTRIBUTES.name, schemas.RAW_ATTRIBUTE_SCHEMA, ["id"]
        )
        self.viewings = create_raw(
            VIEWINGS.name,
            schemas.RAW_VIEWING_SCHEMA,
            star.VIEWING_KEY,
            daily_partitioning,
        )
        self.dim_apartments = create_processed(
            "dim_apartments", schemas.DIM_APARTMENT_SCHEMA, ["apartment_id"]
        )
        self.dim_users = create_processed(
            "dim_users", schemas.DIM_USER_SCHEMA, ["user_id"]
        )
        self.fact = create_processed(
            FACT_TABLE,
            schemas.FACT_SCHEMA,
            star.FACT_KEY,
            daily_partitioning,
            tracked_column="viewing_id",
        )
        self.rejected_viewings = create_processed(
            "rejected_viewings",
            schemas.REJECTED_SCHEMA,
            star.FACT_KEY,
            by_month("viewed_at"),
        )
        self.positions = LoadPositionTable(spark, f"{root}/load_positions")
        self.positions.start(schemas.WATERMARK_COLUMNS | {FACT_TABLE: "viewed_at"})

    def load_listings(self, source: DataFrame, load_time: datetime) -> None:
        """Upsert changed listings, setting ``last_modified_timestamp`` to the load time."""
        if extract := self._extract(
            LISTINGS.name, source, schemas.LISTING_SCHEMA, load_time
        ):
            updates = extract.rows.withColumn(
                "last_modified_timestamp", F.lit(load_time)
            )
            self.listings.merge(updates)
            self.positions.save(extract.reached)

    def load_attributes(self, source: DataFrame, load_time: datetime) -> None:
        """Upsert new and changed listing attributes. Rows deleted at the source are retained."""
        if extract := self._extract(
            ATTRIBUTES.name, source, schemas.ATTRIBUTE_SCHEMA, load_time
        ):
            updates = self.attributes.changes_in(extract.rows)
            self.attributes.merge(updates.withColumn("loaded_at", F.lit(load_time)))
            self.positions.save(extract.reached)

    def load_viewings(self, source: DataFrame, load_time: datetime) -> None:
        """Upsert new viewings. Rows with a null key column never match and are all inserted."""
        if extract := self._extract(
            VIEWINGS.name, source, schemas.VIEWING_SCHEMA, load_time
        ):
            merge_fn = partial(
                _merge_viewings, position=extract.stored, load_time=load_time
            )
            self.viewings.merge(extract.rows, merge_fn)
            self.positions.save(extract.reached)

    def load_star_schema(self, load_time: datetime) -> None:
        """Merge raw zone data into both dimensions, then into the fact table."""
        position = self.positions.get(FACT_TABLE)
        if not position.covers(load_time):
            run_concurrently(
                self.spark,
                lambda: self.merge_dim_apartments(loaded_after=position.load_time),
                lambda: self.merge_dim_users(loaded_after=position.load_time),
            )
            self.positions.save(self._merge_fact(position, load_time))

    def merge_dim_apartments(self, loaded_after: datetime | None = None) -> None:
        """Upsert listings that have attributes, optionally only those changed after ``loaded_after``."""
        listings = self.listings.read()
        attributes = self.attributes.read()
        if loaded_after:
            changes = [
                rows_after(listings, "last_modified_timestamp", loaded_after),
                rows_after(attributes, "loaded_at", loaded_after),
            ]
            changed_ids = materialize_lookup(
                union_by_name(changes).select("id").distinct()
            )
            listings = lookup_join(listings, changed_ids, ["id"], "left_semi")
            attributes = lookup_join(attributes, changed_ids, ["id"], "left_semi")
        apartments = star.dim_apartments(listings, attributes)
        self.dim_apartments.merge(self.dim_apartments.changes_in(apartments))

    def merge_dim_users(self, loaded_after: datetime | None = None) -> None:
        """Insert new users from the raw viewings, optionally only rows loaded after ``loaded_after``."""
        viewings = rows_after(self.viewings.read(), "loaded_at", loaded_after)
        self.dim_users.merge(
            self.dim_users.changes_in(star.dim_users(viewings)), insert_missing
        )

    def _merge_fact(self, position: LoadPosition, load_time: datetime) -> LoadPosition:
        """Merge raw viewings into the fact table from its watermark and quarantine rejected rows."""
        since = self._resume_from(position) or EPOCH
        partitions = [
            day for day in self.viewings.partitions() if day >= since.date().isoformat()
        ]
        raw_tables = (
            self.viewings.read(partitions),
            self.listings.read(),
            self.attributes.read(),
        )
        with cached(
            star.add_rejection_reason(star.enrich_viewings(*raw_tables, since))
        ) as candidates:
            accepted = star.to_fact_rows(
                candidates.where(F.isnull("reason")).drop("reason")
            )
            id_options = {
                "id_column": "viewing_id",
                "next_id": (self.fact.greatest() or 0) + 1,
            }
            new_position = take_extract(accepted, position, load_time)
            run_concurrently(
                self.spark,
                lambda: self.fact.merge(accepted, merge_with_ids, **id_options),
                lambda: self.rejected_viewings.merge(
                    candidates.where(F.isnotnull("reason")).to(
                        parse_schema(schemas.REJECTED_SCHEMA)
                    )
                ),
            )
        log.info("Merged %d viewing(s) into the fact", new_position.rows_extracted)
        return new_position

    def _extract(
        self, name: str, source: DataFrame, schema: str, load_time: datetime
    ) -> _Extract | None:
        """Extract new rows, mapping columns to ``schema`` by position. Return None if already loaded."""
        position = self.positions.get(name)
        if position.covers(load_time):
            return None
        df = rows_after(source, position.load_column, self._resume_from(position))
        landing_path = f"{self.root}/landing/{name}" if self.land_extracts else None
        new_position = take_extract(df, position, load_time, landing_path)
        log.info("Extracted %d row(s) of %s", new_position.rows_extracted, name)
        if landing_path:
            return _Extract(
                load_csv(self.spark, landing_path, schema), position, new_position
            )
        return _Extract(df.toDF(*parse_schema(schema).names), position, new_position)

    def _resume_from(self, position: LoadPosition) -> datetime | None:
        return position.position_after and position.position_after - self.lookback


def _merge_viewings(
    stored: DataFrame,
    loaded: DataFrame,
    keys: Sequence[str],
    position: LoadPosition,
    load_time: datetime,
) -> DataFrame:
    """Keep the highest version per non-null key, and every source occurrence of null-key rows.

    Null-key rows stored after the last successful load come from an interrupted run. They are
    dropped because ``loaded`` contains them again. Null-key rows re-read by a lookback are not
    inserted twice.
    """
    has_key = all_not_null(keys)
    audit_columns = {"loaded_at": F.lit(load_time)}
    keyed_inputs = stored.where(has_key), loaded.where(has_key).withColumns(
        audit_columns
    )
    upserted = put_latest(*keyed_inputs, keys, [*star.VERSION_ORDER, "loaded_at"])
    existing_keyless = stored.where(
        ~has_key & (F.col("loaded_at") <= F.lit(position.load_time))
    )
    already_loaded = existing_keyless.where(F.isnotnull("viewed_at")).drop("loaded_at")
    new_keyless = (
        loaded.where(~has_key).exceptAll(already_loaded).withColumns(audit_columns)
    )
    return union_by_name([upserted, existing_keyless, new_keyless])
