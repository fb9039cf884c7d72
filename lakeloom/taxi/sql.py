"""Reference DuckDB SQL for the taxi queries, used by the tests to validate the Spark results."""

_INTEGER_PATTERN = "'^-?[0-9]+$'"
_NUMBER_PATTERN = "'^-?[0-9]+([.][0-9]+)?$'"
_TIMESTAMP_PATTERN = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}$'"

_VALIDATED_RECORDS = f"""
WITH parsed AS (
    SELECT *, stream_name = 'trip_start' AS is_start,
           CASE WHEN try(json_type(payload)) = 'OBJECT'
                THEN try_cast(try_cast(payload AS JSON) AS MAP(VARCHAR, VARCHAR)) END AS fields,
           nullif(fields['trip_id'], '') AS trip_id
    FROM trip_records WHERE stream_name IN ('trip_start', 'trip_end')
), faults AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'not_an_object' WHEN trip_id IS NULL THEN 'trip_id'
        ELSE [
            amount FOR amount IN if(
                is_start, ['estimated_fare_amount'], ['fare_amount', 'tip_amount', 'total_amount']
            ) IF (is_start OR map_contains(fields, amount))
                AND NOT regexp_matches(coalesce(fields[amount], ''), {_NUMBER_PATTERN})
        ][1] END AS fault
    FROM parsed
), checked AS (
    SELECT *, min(sequence_no) FILTER (is_start AND fault IS NULL) OVER trip AS first_start,
           max(sequence_no) FILTER (is_start AND fault IS NULL) OVER trip AS last_start
    FROM faults WINDOW trip AS (PARTITION BY trip_id)
)
"""

_TRIPS_FROM_APPLIED_RECORDS = f"""
final_fields AS (
    SELECT trip_id, entry.key AS name,
           last(entry.value ORDER BY NOT is_start, sequence_no) AS value,
           bool_and(is_start) AS only_start
    FROM (SELECT *, unnest(map_entries(fields)) AS entry FROM applied) GROUP BY ALL
), texts AS (
    SELECT trip_id, if(bool_and(only_start), 'STARTED', 'COMPLETED') AS status,
           map_from_entries(list((name, value))) AS f
    FROM final_fields GROUP BY ALL
), trips AS (
    SELECT trip_id, status,
        try_cast(regexp_extract(f['pickup_location_id'], {_INTEGER_PATTERN}) AS INT) AS pickup_location_id,
        try_cast(regexp_extract(f['dropoff_location_id'], {_INTEGER_PATTERN}) AS INT)
            AS dropoff_location_id,
        try_cast(regexp_extract(f['vendor_id'], {_INTEGER_PATTERN}) AS INT) AS vendor_id,
        try_cast(regexp_extract(f['pickup_datetime'], {_TIMESTAMP_PATTERN}) AS TIMESTAMP) AS pickup_datetime,
        try_cast(regexp_extract(f['estimated_dropoff_datetime'], {_TIMESTAMP_PATTERN}) AS TIMESTAMP)
            AS estimated_dropoff_datetime,
        try_cast(regexp_extract(f['estimated_fare_amount'], {_NUMBER_PATTERN}) AS DECIMAL(18, 2))
            AS estimated_fare_amount,
        try_cast(regexp_extract(f['dropoff_datetime'], {_TIMESTAMP_PATTERN}) AS TIMESTAMP) AS dropoff_datetime,
        f['rate_code'] AS rate_code,
        try_cast(regexp_extract(f['passenger_count'], {_NUMBER_PATTERN}) AS DOUBLE) AS passenger_count,
        try_cast(regexp_extract(f['trip_distance'], {_NUMBER_PATTERN}) AS DOUBLE) AS trip_distance,
        try_cast(regexp_extract(f['fare_amount'], {_NUMBER_PATTERN}) AS DECIMAL(18, 2)) AS fare_amount,
        try_cast(regexp_extract(f['tip_amount'], {_NUMBER_PATTERN}) AS DECIMAL(18, 2)) AS tip_amount,
        try_cast(regexp_extract(f['total_amount'], {_NUMBER_PATTERN}) AS DECIMAL(18, 2)) AS total_amount,
        f['payment_type'] AS payment_type, f['trip_type'] AS trip_type,
        f['pickup_datetime'][:10] AS date_text,
        try_cast(regexp_extract(f['fare_amount'], {_NUMBER_PATTERN}) AS DOUBLE) AS fare,
        try_cast(regexp_extract(f['tip_amount'], {_NUMBER_PATTERN}) AS DOUBLE) AS tip
    FROM texts
)
"""

_REPLAYED = f"""{_VALIDATED_RECORDS},
applied AS (SELECT * FROM checked WHERE fault IS NULL AND sequence_no >= last_start),
{_TRIPS_FROM_APPLIED_RECORDS}
"""

REPLAYED_TRIPS = f"{_REPLAYED} SELECT * EXCLUDE (date_text, fare, tip) FROM trips"

REBUILT_TRIPS = f"""{_VALIDATED_RECORDS}, applied AS (
    SELECT * FROM checked
    WHERE fault IS NULL AND last_start IS NOT NULL AND (sequence_no = last_start OR NOT is_start)
), {_TRIPS_FROM_APPLIED_RECORDS}
SELECT * EXCLUDE (date_text, fare, tip) FROM trips
"""

DAILY_FARES = f"""{_REPLAYED}
SELECT date_text AS pickup_date, sum(paid) AS total_fare, count(*) AS count_trips,
       max(paid) AS max_fare, min(paid) AS min_fare, avg(paid) AS average_fare
FROM (SELECT date_text, coalesce(fare, 0) AS paid FROM trips) GROUP BY ALL
"""

COMPLETED_TRIP_SUMMARY = f"""{_REPLAYED}
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS total_completed_trips,
       sum(fare) AS total_revenue, sum(tip) AS total_tips, avg(fare) AS average_fare,
       sum(trip_distance) AS total_distance, avg(trip_distance) AS average_distance,
       sum(passenger_count) AS total_passengers
FROM trips WHERE status = 'COMPLETED' AND pickup_datetime IS NOT NULL GROUP BY ALL
"""

PEAK_PICKUP_HOUR = f"""{_REPLAYED}
SELECT pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS peak_hour,
       count(*) AS peak_trips, (sum(count(*)) OVER (PARTITION BY pickup_date))::BIGINT AS day_trips
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, peak_hour) = 1
"""

TRIP_REJECTED_RECORDS = f"""{_VALIDATED_RECORDS}
SELECT sequence_no, stream_name, fault AS reason, payload FROM checked WHERE fault IS NOT NULL
"""

_IS_ORPHAN = (
    "NOT is_start AND trip_id IS NOT NULL AND coalesce(first_start > sequence_no, true)"
)

ORPHAN_TRIP_ENDS = f"""{_VALIDATED_RECORDS}
SELECT sequence_no, trip_id, arrived_at,
       if(first_start IS NULL, 'never_started', 'start_later') AS reason
FROM checked WHERE {_IS_ORPHAN}
"""

TRIP_STREAM_METRICS = f"""{_VALIDATED_RECORDS}
SELECT stream_name, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records,
       count(*) FILTER (fault IS NULL AND NOT ({_IS_ORPHAN})) AS applied,
       count(*) FILTER ({_IS_ORPHAN}) AS skipped,
       count(*) FILTER (fault IS NOT NULL AND NOT ({_IS_ORPHAN})) AS failed
FROM checked GROUP BY ALL
"""

OPEN_TRIPS = f"""{_VALIDATED_RECORDS}
SELECT trip_id, any_value(arrived_at) FILTER (sequence_no = last_start) AS last_start_at,
       count(*) FILTER (is_start) AS starts,
       CASE WHEN bool_and(is_start) THEN 'no_end'
            WHEN bool_or(NOT is_start AND sequence_no > first_start) THEN 'end_erased'
            ELSE 'end_too_early' END AS reason
FROM checked WHERE fault IS NULL GROUP BY trip_id HAVING max(sequence_no) = max(last_start)
"""
