"""Reference DuckDB SQL for the web queries, used by the tests to validate the Spark results."""

_DECODED = """
WITH unwrapped AS (
    SELECT *, regexp_full_match(
               data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'
           ) AS is_base64,
           CASE WHEN is_base64 THEN try(decode(from_base64(data))) END AS body
    FROM web_records
), parsed AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object FROM unwrapped
), decoded AS (
    SELECT record_id, arrived_at, data,
           CASE WHEN NOT is_base64 THEN 'bad_base64' WHEN body IS NULL THEN 'bad_utf8'
                WHEN object IS NULL THEN 'not_an_object'
                WHEN 'NULL' IN (json_type(object, 'browser'), json_type(object, 'traffic_source'))
                    THEN 'null_field' END AS reason,
           coalesce(object ->> 'id', '') AS id,
           coalesce(object ->> 'user_id', '') AS user_id,
           coalesce(object ->> 'session_id', '') AS session_id,
           coalesce(object ->> 'ip_address', '') AS ip_address,
           coalesce(object ->> 'city', '') AS city,
           coalesce(object ->> 'state', '') AS state,
           coalesce(object ->> 'browser', '') AS browser,
           if(regexp_matches(browser, 'Mobile|iPhone|Android|iPad'), 'Yes', 'No') AS is_mobile,
           coalesce(object ->> 'traffic_source', '') AS traffic_source,
           CASE WHEN regexp_matches(traffic_source, 'Google|Bing') THEN 'Search Engine'
                WHEN regexp_matches(traffic_source, 'Facebook|YouTube') THEN 'Social Media'
                WHEN contains(traffic_source, 'Email') THEN 'Email'
                ELSE 'Direct' END AS traffic_source_category,
           coalesce(object ->> 'uri', '') AS uri,
           coalesce(object ->> 'event_type', '') AS event_type
    FROM parsed
), events AS (
    SELECT * EXCLUDE (arrived_at, data, reason) REPLACE (
        try_cast(regexp_extract(id, '^-?[0-9]+$') AS BIGINT) AS id,
        try_cast(regexp_extract(user_id, '^-?[0-9]+$') AS BIGINT) AS user_id
    )
    FROM decoded WHERE reason IS NULL
)
"""

ENRICHED_CLICKS = f"{_DECODED} SELECT * EXCLUDE (record_id) FROM events"

WEB_DEAD_LETTERS = f"""{_DECODED}
SELECT record_id, arrived_at, reason, data FROM decoded WHERE reason IS NOT NULL
"""

WEB_RECORD_TRANSFORM = f"""{_DECODED}
SELECT record_id, if(reason IS NULL, 'Ok', 'ProcessingFailed') AS result,
       if(reason IS NOT NULL, data, to_base64(encode(array_to_string([
           '"' || replace(field, '"', '""') || '"'
           FOR field IN [id, user_id, session_id, ip_address, city, state, browser, is_mobile,
                         traffic_source, traffic_source_category, uri, event_type]
       ], ',') || chr(10)))) AS data
FROM decoded
"""

RECENT_CLICKS = f"""{_DECODED}
SELECT (row_number() OVER (ORDER BY id DESC NULLS LAST, record_id))::INT AS row_no,
       * EXCLUDE (record_id)
FROM events QUALIFY row_no <= 10
"""

TRAFFIC_BREAKDOWN = f"""{_DECODED}
SELECT (row_number() OVER (ORDER BY count(*) DESC, traffic_source_category))::INT AS row_no,
       traffic_source_category, count(*) AS total_events,
       count(*) FILTER (is_mobile = 'Yes') AS mobile_events
FROM events GROUP BY traffic_source_category
"""

DEVICE_SEGMENTS = (
    f"{_DECODED} SELECT is_mobile, count(*) AS event_count FROM events GROUP BY ALL"
)

TRAFFIC_ATTRIBUTION = f"""{_DECODED}
SELECT traffic_source_category, count(DISTINCT user_id) AS unique_users FROM events GROUP BY ALL
"""

PAGE_EVENT_COUNTS = f"""{_DECODED}
SELECT uri, event_type, count(*) AS event_count FROM events GROUP BY ALL
"""

WEB_CONSTRAINT_REPORT = f"""{_DECODED}, rules(column_name, max_bytes) AS (
    VALUES ('id', NULL), ('user_id', NULL), ('session_id', 36), ('ip_address', 50), ('city', 255),
           ('state', 255), ('browser', 50), ('traffic_source', 50), ('uri', 255), ('event_type', 50)
), cells AS (
    UNPIVOT (SELECT * EXCLUDE (arrived_at) FROM decoded WHERE reason IS NULL)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, if(max_bytes IS NULL, 'integer', 'max_bytes') AS rule,
       count(cell) AS rows_checked,
       count(*) FILTER (
           strlen(cell) > max_bytes OR max_bytes IS NULL AND cell <> ''
               AND try_cast(regexp_extract(cell, '^-?[0-9]+$') AS BIGINT) IS NULL
       ) AS violations
FROM rules LEFT JOIN cells USING (column_name) GROUP BY column_name, max_bytes
"""
