"""Reference DuckDB SQL for the rental queries. Tests compare the Spark results against these."""

_RENTALS = """
SELECT *, floor(epoch(rental_start_time)) AS began, floor(epoch(rental_end_time)) AS ended,
       (ended - began) / 3600 AS hours
FROM rental_transactions
"""

_KNOWN_USER_RENTALS = (
    f"SELECT * FROM ({_RENTALS}) WHERE user_id IN (SELECT user_id FROM app_users)"
)

_FLEET_RENTALS = f"""
SELECT r.*, l.location_id, v.vehicle_type
FROM ({_RENTALS}) r
JOIN rental_assets l ON l.location_id = r.pickup_location
JOIN rental_assets v ON v.vehicle_id = r.vehicle_id
"""

TRANSACTION_METRICS = f"""
SELECT rental_start_time::DATE::TIMESTAMP AS rental_date_start,
       (rental_start_time::DATE + 1)::TIMESTAMP AS rental_date_end,
       count(*) AS total_transactions, sum(total_amount) AS total_revenue,
       avg(total_amount) AS average_transaction_value, max(hours) AS max_rental_duration,
       min(hours) AS min_rental_duration, avg(hours) AS avg_rental_duration
FROM ({_KNOWN_USER_RENTALS}) WHERE rental_start_time IS NOT NULL GROUP BY ALL
"""

USER_METRICS = f"""
SELECT user_id, count(*) AS total_user_transactions, sum(total_amount) AS user_total_revenue,
       avg(total_amount) AS average_user_spending, sum(hours) AS total_user_rental_hours,
       max(total_amount) AS max_user_spending, min(total_amount) AS min_user_spending
FROM ({_KNOWN_USER_RENTALS}) GROUP BY ALL
"""

LOCATION_PERFORMANCE_METRICS = f"""
SELECT location_id, sum(total_amount) AS location_total_revenue,
       count(*) AS location_total_transactions,
       avg(total_amount) AS average_transaction_amount_at_location,
       max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount,
       count(DISTINCT vehicle_id) AS unique_vehicles_used_at_location
FROM ({_FLEET_RENTALS}) GROUP BY ALL
"""

VEHICLE_PERFORMANCE_METRICS = f"""
SELECT vehicle_type, sum(total_amount) AS type_total_revenue, count(*) AS type_total_transactions,
       avg(total_amount) AS average_transaction_amount_by_type,
       max(total_amount) AS max_transaction_amount_by_type,
       min(total_amount) AS min_transaction_amount_by_type,
       avg(hours) AS avg_rental_duration_by_type
FROM ({_FLEET_RENTALS}) GROUP BY ALL
"""

REVENUE_TREND = f"""
SELECT (row_number() OVER (ORDER BY rental_date_start DESC))::INT AS row_no,
       rental_date_start AS date, total_transactions, total_revenue
FROM ({TRANSACTION_METRICS}) QUALIFY row_no <= 30
"""

TOP_SPENDERS = f"""
SELECT (row_number() OVER (ORDER BY round(user_total_revenue, 2) DESC NULLS LAST, user_id))::INT
           AS row_no,
       user_id, user_total_revenue, total_user_transactions, average_user_spending
FROM ({USER_METRICS}) QUALIFY row_no <= 20
"""

VEHICLE_TYPES_BY_REVENUE = f"""
SELECT (row_number() OVER (
           ORDER BY round(type_total_revenue, 2) DESC NULLS LAST, vehicle_type NULLS LAST
       ))::INT AS row_no,
       vehicle_type, type_total_revenue, type_total_transactions, avg_rental_duration_by_type
FROM ({VEHICLE_PERFORMANCE_METRICS})
"""

LOCATIONS_BY_VOLUME = f"""
SELECT row_number() OVER (ORDER BY location_total_transactions DESC, location_id) AS row_no,
       location_id, location_total_transactions, location_total_revenue,
       unique_vehicles_used_at_location
FROM ({LOCATION_PERFORMANCE_METRICS})
"""

RENTAL_JOIN_LOSSES = """
SELECT CASE WHEN user_id IS NULL THEN 'missing'
            WHEN user_id IN (SELECT user_id FROM app_users) THEN 'known'
            ELSE 'unknown' END AS user_state,
       CASE WHEN vehicle_id IS NULL THEN 'missing'
            WHEN vehicle_id IN (SELECT vehicle_id FROM rental_assets) THEN 'known'
            ELSE 'unknown' END AS vehicle_state,
       CASE WHEN pickup_location IS NULL THEN 'missing'
            WHEN pickup_location IN (SELECT location_id FROM rental_assets) THEN 'known'
            ELSE 'unknown' END AS location_state,
       count(*) AS rentals, sum(total_amount) AS revenue
FROM rental_transactions GROUP BY 1, 2, 3
"""

FLEET_UTILIZATION = f"""
WITH usable AS (SELECT * FROM ({_RENTALS}) WHERE ended > began),
changes AS (
    SELECT vehicle_id, began AS moment, 1 AS change FROM usable
    UNION ALL SELECT vehicle_id, ended, -1 FROM usable
), stretches AS (
    SELECT vehicle_id, sum(sum(change)) OVER timeline AS running,
           lead(moment) OVER timeline - moment AS seconds
    FROM changes GROUP BY vehicle_id, moment
    WINDOW timeline AS (PARTITION BY vehicle_id ORDER BY moment)
), vehicles AS (
    SELECT vehicle_id,
           (SELECT count(DISTINCT transaction_id) FROM usable u WHERE u.vehicle_id = v.vehicle_id)
               AS rentals,
           (SELECT sum(seconds) FROM stretches s WHERE s.vehicle_id = v.vehicle_id AND running > 0)
               AS seconds
    FROM (SELECT DISTINCT vehicle_id FROM rental_assets WHERE vehicle_id IS NOT NULL) v
)
SELECT vehicle_id, rentals, coalesce(seconds / 3600, 0) AS rented_hours,
       coalesce(seconds / (SELECT max(ended) - min(began) FROM usable), 0) AS utilization
FROM vehicles
"""

RENTALS_TO_STREAM_RECORDS = """
SELECT *, to_base64(encode(payload)) AS data
FROM (
    SELECT transaction_id AS partition_key, json_object(
        'transaction_id', transaction_id,
        'user_id', coalesce(user_id::VARCHAR, ''),
        'vehicle_id', coalesce(vehicle_id::VARCHAR, ''),
        'pickup_location', coalesce(pickup_location::VARCHAR, ''),
        'rental_start_time', coalesce(strftime(rental_start_time, '%Y-%m-%d %H:%M:%S'), ''),
        'rental_end_time', coalesce(strftime(rental_end_time, '%Y-%m-%d %H:%M:%S'), ''),
        'total_amount', coalesce(total_amount::DECIMAL(38, 2)::VARCHAR, '')
    )::VARCHAR AS payload
    FROM rental_transactions
)
"""
