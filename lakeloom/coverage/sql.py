"""Reference DuckDB SQL for the coverage queries. Tests compare the Spark results against these."""

_NUMBER_PATTERN = "'^-?[0-9]+([.][0-9]+)?$'"

COVERAGE_PARSE_RECORDS = f"""
SELECT sequence_no, object IS NOT NULL AS is_object,
       CASE WHEN regexp_full_match(object ->> 'hour', '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN ('2024-06-01 ' || (object ->> 'hour'))::TIMESTAMP END AS event_time,
       strftime(event_time, '%H') AS partition_hour,
       object ->> 'hour' AS hour,
       try_cast(regexp_extract(object ->> 'lat', {_NUMBER_PATTERN}) AS DOUBLE) AS lat,
       try_cast(regexp_extract(object ->> 'long', {_NUMBER_PATTERN}) AS DOUBLE) AS long,
       object ->> 'signal' AS signal, object ->> 'network' AS network,
       object ->> 'operator' AS operator, object ->> 'status' AS status,
       object ->> 'description' AS description,
       try_cast(regexp_extract(object ->> 'speed', {_NUMBER_PATTERN}) AS DOUBLE) AS speed,
       object ->> 'satellites' AS satellites,
       try_cast(regexp_extract(object ->> 'precission', {_NUMBER_PATTERN}) AS DOUBLE) AS precission,
       object ->> 'provider' AS provider, object ->> 'activity' AS activity,
       object ->> 'postal_code' AS postal_code
FROM (
    SELECT sequence_no, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
    FROM coverage_records
)
"""

WINDOWED_READINGS = f"""
SELECT sequence_no, event_time, partition_hour,
       time_bucket(INTERVAL 2 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 2 MINUTE AS window_end,
       nullif(postal_code, '') AS postal_code, nullif(operator, '') AS operator,
       nullif(provider, '') AS provider, nullif(status, '') AS status, precission,
       try_cast(regexp_extract(signal, {_NUMBER_PATTERN}) AS DOUBLE) AS signal,
       try_cast(regexp_extract(satellites, {_NUMBER_PATTERN}) AS DOUBLE) AS satellites
FROM ({COVERAGE_PARSE_RECORDS}) WHERE event_time IS NOT NULL
"""

_IN_CLOSED_WINDOWS = f"""
SELECT * FROM ({WINDOWED_READINGS})
QUALIFY window_end <= max(event_time) OVER () - INTERVAL 2 MINUTE
"""

SIGNAL_STRENGTH_BY_OPERATOR = f"""
SELECT window_start, window_end, postal_code, operator, partition_hour,
       avg(signal) AS average_signal
FROM ({_IN_CLOSED_WINDOWS}) GROUP BY ALL
"""

GPS_PRECISION_BY_PROVIDER = f"""
SELECT window_start, window_end, provider, partition_hour,
       avg(precission) AS average_precision, avg(satellites) AS average_satellites
FROM ({_IN_CLOSED_WINDOWS}) GROUP BY ALL
"""

STATUS_COUNT = f"""
SELECT window_start, window_end, postal_code, status, partition_hour, count(*) AS status_count
FROM ({_IN_CLOSED_WINDOWS}) GROUP BY ALL
"""

LATEST_SIGNAL_STRENGTH = f"""
SELECT (row_number() OVER (ORDER BY window_start DESC, postal_code, operator))::INT AS row_no,
       operator, round(average_signal::DECIMAL(30, 10))::DOUBLE AS average_signal,
       partition_hour, postal_code, window_start, window_end
FROM ({SIGNAL_STRENGTH_BY_OPERATOR}) QUALIFY row_no <= 10
"""

LATEST_GPS_PRECISION = f"""
SELECT (row_number() OVER (ORDER BY window_start DESC, provider))::INT AS row_no, provider,
       round(average_precision::DECIMAL(30, 10), 2)::DOUBLE AS average_precision,
       round(average_satellites::DECIMAL(30, 10), 2)::DOUBLE AS average_satellites,
       partition_hour, window_start, window_end
FROM ({GPS_PRECISION_BY_PROVIDER}) QUALIFY row_no <= 10
"""

LATEST_STATUS_COUNT = f"""
SELECT (row_number() OVER (ORDER BY window_start DESC, postal_code, status))::INT AS row_no,
       status, status_count, partition_hour, postal_code, window_start, window_end
FROM ({STATUS_COUNT}) QUALIFY row_no <= 10
"""

COVERAGE_LATE_RECORDS = f"""
SELECT *, date_diff('second', event_time, watermark_time) AS seconds_behind
FROM (
    SELECT sequence_no, event_time, window_end,
           max(event_time) OVER (
               ORDER BY sequence_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 2 MINUTE AS watermark_time
    FROM ({WINDOWED_READINGS})
)
WHERE window_end <= watermark_time
"""
