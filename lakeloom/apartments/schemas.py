"""Schemas for the source and warehouse tables."""

from lakeloom.sources.datasets import Dataset

LISTING_SCHEMA = (
    "id bigint, title string, source string, price decimal(10,2), currency string, "
    "listing_created_on timestamp, is_active boolean, last_modified_timestamp timestamp"
)

_PROPERTY_FIELDS = "category string, body string, amenities string, bathrooms decimal(3,1), bedrooms decimal(3,1)"
_RENTAL_FIELDS = (
    "has_photo string, pets_allowed string, price_display string, price_type string, "
    "square_feet int, address string, cityname string, state string, latitude decimal(10,7), "
    "longitude decimal(10,7)"
)
DETAILS_SCHEMA = f"{_PROPERTY_FIELDS}, fee decimal(10,2), {_RENTAL_FIELDS}"
ATTRIBUTE_SCHEMA = f"id bigint, {DETAILS_SCHEMA}"
RAW_ATTRIBUTE_SCHEMA = f"{ATTRIBUTE_SCHEMA}, loaded_at timestamp"

_VIEWING_FIELDS = "viewed_at timestamp, is_wishlisted string, call_to_action string"
# The second column is named ``id`` in the source; positional column mapping renames it on load.
VIEWING_SCHEMA = f"user_id bigint, apartment_id bigint, {_VIEWING_FIELDS}"
RAW_VIEWING_SCHEMA = f"{VIEWING_SCHEMA}, loaded_at timestamp"

# Snapshot archives of the source tables. ``snapshot_date`` identifies the load a row is visible to.
LISTINGS = Dataset("apartments", f"{LISTING_SCHEMA}, snapshot_date date")
ATTRIBUTES = Dataset("apartment_attributes", f"{ATTRIBUTE_SCHEMA}, snapshot_date date")
VIEWINGS = Dataset(
    "apartment_viewings",
    f"user_id bigint, id bigint, {_VIEWING_FIELDS}, snapshot_date date",
)

# Watermark column for incremental extraction of each source table. None means a full extract.
WATERMARK_COLUMNS = {
    LISTINGS.name: "last_modified_timestamp",
    ATTRIBUTES.name: None,
    VIEWINGS.name: "viewed_at",
}

DIM_APARTMENT_SCHEMA = (
    f"apartment_id bigint, title string, {_PROPERTY_FIELDS}, {_RENTAL_FIELDS}"
)
DIM_USER_SCHEMA = "user_id bigint"
FACT_SCHEMA = (
    "viewing_id bigint, apartment_id bigint, user_id bigint, viewed_at timestamp, "
    "is_wishlisted boolean, call_to_action string, price decimal(10,2), fee decimal(10,2), "
    "currency string"
)
REJECTED_SCHEMA = f"{VIEWING_SCHEMA}, reason string"
