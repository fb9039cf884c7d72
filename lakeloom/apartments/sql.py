"""DuckDB reference SQL for the apartment queries, used by the tests to verify the Spark results."""

_LOAD_DATES = """
SELECT snapshot_date FROM apartments UNION SELECT snapshot_date FROM apartment_attributes
UNION SELECT snapshot_date FROM apartment_viewings
"""

_EXTRACTED_LISTINGS = """
SELECT * FROM (
    SELECT *, (SELECT max(last_modified_timestamp) FROM apartments e
               WHERE e.snapshot_date < a.snapshot_date) AS load_position
    FROM apartments a
) WHERE load_position IS NULL OR last_modified_timestamp > load_position
"""

_VIEWINGS_WITH_WATERMARK = """
SELECT *, (SELECT max(viewed_at) FROM apartment_viewings e
           WHERE e.snapshot_date < v.snapshot_date) AS load_position
FROM apartment_viewings v
"""

_EXTRACTED_VIEWINGS = f"""
SELECT * FROM ({_VIEWINGS_WITH_WATERMARK}) WHERE load_position IS NULL OR viewed_at > load_position
"""

_LATEST_PER_ID = (
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1"
)
_LATEST_LISTINGS = f"SELECT * FROM apartments {_LATEST_PER_ID}"

_IS_PREFERRED_VERSION = """
row_number() OVER (
    PARTITION BY id, user_id, viewed_at
    ORDER BY is_wishlisted DESC NULLS LAST, call_to_action DESC NULLS LAST
) = 1
"""

_STORED_VIEWINGS = f"""
SELECT * FROM ({_EXTRACTED_VIEWINGS})
QUALIFY {_IS_PREFERRED_VERSION} OR id IS NULL OR user_id IS NULL OR viewed_at IS NULL
"""

RAW_APARTMENTS = f"""
SELECT id, title, source, price, currency, listing_created_on, is_active,
       snapshot_date::TIMESTAMP AS last_modified_timestamp
FROM ({_EXTRACTED_LISTINGS}) {_LATEST_PER_ID}
"""

RAW_APARTMENT_ATTRIBUTES = f"""
SELECT * EXCLUDE (snapshot_date) FROM apartment_attributes {_LATEST_PER_ID}
"""

RAW_APARTMENT_VIEWINGS = f"""
SELECT user_id, id AS apartment_id, viewed_at, is_wishlisted, call_to_action
FROM ({_STORED_VIEWINGS})
"""

RAW_VIEWINGS_WITH_LOOKBACK = f"""
SELECT user_id, id AS apartment_id, viewed_at, is_wishlisted, call_to_action
FROM ({_VIEWINGS_WITH_WATERMARK})
WHERE load_position IS NULL OR viewed_at > load_position - INTERVAL 48 HOUR
QUALIFY {_IS_PREFERRED_VERSION} OR id IS NULL OR user_id IS NULL OR viewed_at IS NULL
"""

DIM_APARTMENTS = f"""
SELECT a.id AS apartment_id, a.title, d.* EXCLUDE (id, fee)
FROM ({RAW_APARTMENTS}) a JOIN ({RAW_APARTMENT_ATTRIBUTES}) d ON a.id = d.id
"""

DIM_USERS = (
    f"SELECT DISTINCT user_id FROM ({_EXTRACTED_VIEWINGS}) WHERE user_id IS NOT NULL"
)

_CANDIDATES = f"""
WITH loads AS (SELECT snapshot_date AS load_date FROM ({_LOAD_DATES})),
listings AS (
    SELECT load_date, id, price, currency
    FROM loads JOIN ({_EXTRACTED_LISTINGS}) ON snapshot_date <= load_date
    QUALIFY row_number() OVER (PARTITION BY load_date, id ORDER BY snapshot_date DESC) = 1
), details AS (
    SELECT load_date, id, fee FROM loads JOIN apartment_attributes ON snapshot_date <= load_date
    QUALIFY row_number() OVER (PARTITION BY load_date, id ORDER BY snapshot_date DESC) = 1
), loadable AS (
    SELECT * FROM listings JOIN details USING (load_date, id) JOIN ({_STORED_VIEWINGS}) USING (id)
    WHERE snapshot_date <= load_date AND viewed_at >= '1970-01-01'
), candidates AS (
    SELECT * FROM loadable l
    WHERE viewed_at >= (SELECT coalesce(max(viewed_at), '1970-01-01') FROM loadable e
                        WHERE e.load_date < l.load_date AND e.user_id IS NOT NULL)
)
"""

REJECTED_VIEWINGS = f"""{_CANDIDATES}
SELECT user_id, id AS apartment_id, viewed_at, is_wishlisted, call_to_action,
       if(user_id IS NULL, 'no_user', 'key_collision') AS reason
FROM candidates
QUALIFY load_date = max(load_date) OVER (PARTITION BY id, viewed_at)
    AND coalesce(user_id > min(user_id) OVER (PARTITION BY id, viewed_at), true)
"""

APARTMENT_WAREHOUSE_FACT = f"""{_CANDIDATES}, staged AS (
    SELECT *, min(load_date) OVER (PARTITION BY id, viewed_at) AS first_load
    FROM candidates WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, viewed_at ORDER BY load_date DESC, user_id) = 1
)
SELECT row_number() OVER (ORDER BY first_load, viewed_at, id) AS viewing_id, id AS apartment_id,
       user_id, viewed_at, is_wishlisted = 'Y' AS is_wishlisted, call_to_action,
       price, fee, currency
FROM staged
"""

FACT_APARTMENT_VIEWINGS = f"""
SELECT row_number() OVER (ORDER BY viewed_at, id, user_id) AS viewing_id, id AS apartment_id,
       user_id, viewed_at, is_wishlisted = 'Y' AS is_wishlisted, call_to_action,
       price, fee, currency
FROM (SELECT * FROM apartment_viewings QUALIFY {_IS_PREFERRED_VERSION})
JOIN ({_LATEST_LISTINGS}) USING (id) JOIN ({RAW_APARTMENT_ATTRIBUTES}) USING (id)
WHERE user_id IS NOT NULL AND viewed_at >= '1970-01-01'
"""

APARTMENT_EXTRACTS = f"""
WITH extracted AS (
    SELECT snapshot_date, 'apartments' AS table_name, last_modified_timestamp AS reached, 1 AS one
    FROM ({_EXTRACTED_LISTINGS})
    UNION ALL SELECT snapshot_date, 'apartment_attributes', NULL, 1 FROM apartment_attributes
    UNION ALL SELECT snapshot_date, 'apartment_viewings', viewed_at, 1 FROM ({_EXTRACTED_VIEWINGS})
), runs AS (
    SELECT snapshot_date,
           unnest(['apartments', 'apartment_attributes', 'apartment_viewings']) AS table_name,
           unnest(['last_modified_timestamp', NULL, 'viewed_at']) AS load_column
    FROM ({_LOAD_DATES})
)
SELECT snapshot_date, table_name, load_column,
       max(max(reached)) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS position_before,
       count(one) AS rows_extracted, max(max(reached)) OVER history AS position_after
FROM runs LEFT JOIN extracted USING (snapshot_date, table_name)
GROUP BY snapshot_date, table_name, load_column
WINDOW history AS (PARTITION BY table_name ORDER BY snapshot_date)
"""

BULK_LOADED_ATTRIBUTES = (
    "SELECT id AS apartment_id, * EXCLUDE (id) FROM apartment_attributes"
)

MISSED_LATE_VIEWINGS = f"""
SELECT snapshot_date, user_id, id AS apartment_id, viewed_at, load_position,
       coalesce(viewed_at > load_position - INTERVAL 48 HOUR, false) AS recovered_by_lookback
FROM ({_VIEWINGS_WITH_WATERMARK})
WHERE load_position IS NOT NULL AND (viewed_at IS NULL OR viewed_at <= load_position)
"""

VIEWING_KEY_CONFLICTS = """
SELECT id AS apartment_id, viewed_at, count(*) AS row_count, count(DISTINCT user_id) AS viewers,
       count(DISTINCT (user_id, is_wishlisted, call_to_action)) AS versions
FROM apartment_viewings WHERE id IS NOT NULL AND viewed_at IS NOT NULL
GROUP BY ALL HAVING row_count > 1
"""

VIEWING_ENGAGEMENT_BY_CITY = f"""
SELECT state, cityname, currency, count(*) AS viewings, count(DISTINCT user_id) AS viewers,
       count(DISTINCT id) AS apartments_viewed,
       count(*) FILTER (is_wishlisted = 'Y') / count(*) AS wishlist_rate,
       avg(price) AS average_price
FROM apartment_viewings
JOIN ({_LATEST_LISTINGS}) USING (id) JOIN ({RAW_APARTMENT_ATTRIBUTES}) USING (id)
GROUP BY ALL
"""

APARTMENT_CONSTRAINT_REPORT = """
SELECT 'apartments' AS table_name, unnest(['title', 'currency']) AS column_name,
       'max_bytes' AS rule, count(*) AS rows_checked,
       unnest([count(*) FILTER (strlen(title) > 255), count(*) FILTER (strlen(currency) > 10)])
           AS violations
FROM apartments
UNION ALL
SELECT 'apartment_attributes', unnest(['category', 'body', 'address', 'cityname', 'state']),
       'max_bytes', count(*),
       unnest([count(*) FILTER (strlen(category) > 255), count(*) FILTER (strlen(body) > 2000),
               count(*) FILTER (strlen(address) > 255), count(*) FILTER (strlen(cityname) > 100),
               count(*) FILTER (strlen(state) > 50)])
FROM apartment_attributes
UNION ALL
SELECT 'apartment_viewings',
       unnest(['is_wishlisted', 'call_to_action', 'id', 'user_id', 'id,user_id,viewed_at']),
       unnest(['max_bytes', 'max_bytes', 'not_null', 'not_null', 'unique']), count(*),
       unnest([count(*) FILTER (strlen(is_wishlisted) > 1),
               count(*) FILTER (strlen(call_to_action) > 50),
               count(*) - count(id), count(*) - count(user_id),
               count(whole_key) - count(DISTINCT whole_key)])
FROM (SELECT *, id || '/' || user_id || '/' || viewed_at AS whole_key FROM apartment_viewings)
"""
