"""Independent DuckDB reference queries for the `fare_serving` plans."""

from __future__ import annotations

from farelane.plans.fare_training_sql import (
    CALENDAR_COLUMNS,
    CATEGORICAL_FEATURES,
    FLIGHT_FEATURES,
    NUMERIC_FEATURES,
    encode_features_sql,
)
from farelane.plans.shared_sql import (
    parse_date_sql,
    finite_or_null_sql,
    feature_value_sql,
    json_number_sql,
    json_string_sql,
    json_field_sql,
    parse_strict_json_sql,
    weighted_term_sql,
)

_INPUT_COLUMNS = (*CATEGORICAL_FEATURES, "flight_hours", "distance_km", "flight_date")


def _record_field_sql(name: str) -> str:
    return json_field_sql("record", f"'{name}'")


REQUEST_RECORDS = f"""
WITH bodies AS (
    SELECT request_id, received_at, endpoint, {parse_strict_json_sql("payload")} AS body
    FROM (SELECT DISTINCT * FROM price_requests)
), elements AS (
    SELECT * EXCLUDE (body), 0 AS record_index, body AS record FROM bodies WHERE endpoint = 'predict'
    UNION ALL
    SELECT * EXCLUDE (body), CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER),
           unnest(json_extract(body, '$[*]'))
    FROM bodies WHERE endpoint = 'predict-batch' AND json_type(body) = 'ARRAY'
    UNION ALL
    SELECT * EXCLUDE (body), NULL, NULL
    FROM bodies WHERE endpoint = 'predict-batch' AND json_type(body) IS DISTINCT FROM 'ARRAY'
), typed AS (
    SELECT *, {json_string_sql(_record_field_sql("from"))} AS origin, {json_string_sql(_record_field_sql("to"))} AS destination,
           {json_string_sql(_record_field_sql("flightType"))} AS flight_type, {json_string_sql(_record_field_sql("agency"))} AS agency,
           nullif({finite_or_null_sql(json_number_sql(_record_field_sql("time")))}, 0) AS flight_hours,
           {finite_or_null_sql(json_number_sql(_record_field_sql("distance")))} AS distance_km, {parse_date_sql(json_string_sql(_record_field_sql("date")))} AS flight_date,
           [name FOR name IN ['from', 'to', 'flightType', 'agency', 'time', 'distance', 'date']
            IF NOT list_contains(json_keys(record), name)] AS absent
    FROM elements
)
SELECT request_id, received_at, endpoint, record_index,
       CASE WHEN record_index IS NULL THEN 'not_array'
            WHEN endpoint = 'predict' AND coalesce(json_type(record), 'NULL') = 'NULL' THEN 'invalid_json'
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN len(absent) > 0 THEN 'missing_fields'
            WHEN {" OR ".join(f"{name} IS NULL" for name in _INPUT_COLUMNS)} THEN 'bad_value' END AS error_code,
       if(error_code = 'missing_fields', absent, NULL) AS missing_fields,
       {", ".join(f"if(error_code IS NULL, {name}, NULL) AS {name}" for name in _INPUT_COLUMNS)}
FROM typed
"""

_REQUEST_FEATURES = f"""
SELECT *, {CALENDAR_COLUMNS}, distance_km / flight_hours AS distance_per_hour FROM ({REQUEST_RECORDS})
"""


def _predict_fare_sql(source_sql: str) -> str:
    """Build SQL that adds the unrounded predicted `fare`, which is null if any feature is null."""
    term = weighted_term_sql(feature_value_sql(CATEGORICAL_FEATURES, NUMERIC_FEATURES))
    has_all_features = " AND ".join(
        f"{name} IS NOT NULL" for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES
    )
    return f"""
    SELECT * EXCLUDE (weights), if({has_all_features}, coalesce(list_sum([{term} FOR w IN weights]), 0), NULL) AS fare
    FROM (SELECT *, (SELECT list(price_weights) FROM price_weights) AS weights FROM ({source_sql})) r
    """


PARSE_REQUEST_RECORDS = (
    f"SELECT * EXCLUDE (received_at, endpoint) FROM ({REQUEST_RECORDS})"
)

REQUEST_FEATURE_VECTORS = encode_features_sql(
    f"SELECT * FROM ({_REQUEST_FEATURES}) WHERE error_code IS NULL",
    "request_id, record_index",
)

SCORED_RECORDS = f"SELECT *, round(fare, 2) AS predicted_price FROM ({_predict_fare_sql(_REQUEST_FEATURES)})"

SCORE_SINGLE_REQUESTS = f"""
SELECT request_id, predicted_price, if(error_code IS NULL, 'linear', NULL) AS model_used, error_code, missing_fields
FROM ({SCORED_RECORDS}) WHERE endpoint = 'predict'
"""

SCORE_BATCH_REQUESTS = f"""
SELECT request_id, record_index, predicted_price, error_code, missing_fields
FROM ({SCORED_RECORDS}) WHERE endpoint = 'predict-batch'
"""

BATCH_RESPONSES = f"""
SELECT request_id, if(refused, NULL, 'linear') AS model_used, if(refused, NULL, coalesce(results, [])) AS predictions,
       if(refused, 'not_array', NULL) AS error_code
FROM (SELECT DISTINCT request_id FROM price_requests WHERE endpoint = 'predict-batch')
LEFT JOIN (
    SELECT request_id, bool_or(record_index IS NULL) AS refused,
           list(struct_pack(record_index, predicted_price, error_code) ORDER BY record_index) AS results
    FROM ({SCORE_BATCH_REQUESTS}) GROUP BY request_id
) USING (request_id)
"""

UNSEEN_REQUEST_CATEGORIES = f"""
SELECT feature, category, count(*) AS record_count, count(DISTINCT request_id) AS request_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT *, unnest({list(CATEGORICAL_FEATURES)}) AS feature, unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS category
    FROM ({REQUEST_RECORDS}) WHERE error_code IS NULL
) ANTI JOIN price_weights USING (feature, category)
GROUP BY feature, category
"""

SCORE_FLIGHTS = f"""
SELECT travel_code, origin, destination, flight_type, agency, flight_date, price,
       fare AS predicted_price, price - fare AS residual
FROM ({_predict_fare_sql(FLIGHT_FEATURES)})
"""

_ERROR_METRICS = """
count(*) AS scored_rows, avg(residual) AS mean_error, avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse,
CASE WHEN count(*) < 2 THEN NULL WHEN min(price) = max(price) THEN if(bool_and(residual = 0), 1, 0)
     ELSE 1 - sum(residual ^ 2) / (count(*) * var_pop(price)) END AS r2
"""

REGRESSION_METRICS = f"""
SELECT scored_rows, round(mae, 3) AS mae, round(rmse, 3) AS rmse, round(r2, 4) AS r2,
       coalesce(round(r2, 4) >= 0.9, false) AS passes_gate
FROM (SELECT {_ERROR_METRICS} FROM ({SCORE_FLIGHTS}) WHERE residual IS NOT NULL)
"""

PRICE_ERROR_BY_ROUTE = f"""
SELECT origin, destination, {_ERROR_METRICS} FROM ({SCORE_FLIGHTS}) WHERE residual IS NOT NULL GROUP BY origin, destination
"""

_FORM_CHOICES = """
SELECT *, unnest((SELECT list(DISTINCT agency) FROM flights WHERE agency IS NOT NULL)) AS agency,
       1 AS month, 2 AS day_of_week, 0 AS is_weekend, 1 AS quarter, distance_km / flight_hours AS distance_per_hour
FROM (
    SELECT *, unnest((SELECT list(DISTINCT flight_type) FROM flights WHERE flight_type IS NOT NULL)) AS flight_type
    FROM (
        SELECT origin, destination, avg(flight_hours) AS flight_hours, avg(distance_km) AS distance_km
        FROM flights
        WHERE origin <> destination AND isfinite(flight_hours) AND flight_hours > 0
          AND isfinite(distance_km) AND distance_km > 0
        GROUP BY ALL
    )
)
"""

ROUTE_FARE_GRID = f"""
SELECT origin, destination, flight_type, agency, flight_hours, distance_km, round(fare, 2) AS predicted_price
FROM ({_predict_fare_sql(_FORM_CHOICES)})
"""


def _unpivot_features_sql(table: str, date_expr: str) -> str:
    categorical_queries = [
        f"SELECT {date_expr}, '{name}', {name}, CAST(NULL AS DOUBLE) FROM {table}"
        for name in CATEGORICAL_FEATURES
    ]
    return " UNION ALL ".join(
        [
            *categorical_queries,
            *[
                f"SELECT {date_expr}, '{name}', NULL, {name} FROM {table}"
                for name in NUMERIC_FEATURES
            ],
        ]
    )


REQUEST_INPUT_DRIFT = f"""
WITH trained AS MATERIALIZED (FROM ({FLIGHT_FEATURES}) WHERE usable),
asked AS MATERIALIZED (FROM ({_REQUEST_FEATURES}) WHERE error_code IS NULL),
inputs(request_day, feature, category, amount) AS (
    {_unpivot_features_sql("asked", "CAST(received_at AS DATE)")} UNION ALL {_unpivot_features_sql("trained", "NULL")}
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(amount ORDER BY amount) AS sorted FROM inputs WHERE request_day IS NULL GROUP BY ALL)
    WHERE feature IN ('flight_hours', 'distance_km', 'distance_per_hour')
), bins AS (
    SELECT request_day, feature, count(*) AS n,
           coalesce(category, CAST(coalesce(len([e FOR e IN edges IF e < amount]), amount) AS VARCHAR)) AS bin
    FROM inputs LEFT JOIN deciles USING (feature) GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY request_day, feature) AS share FROM bins
), sides AS (
    SELECT request_day, feature, bin, n, share AS p, 0 AS q FROM shares WHERE request_day IS NOT NULL
    UNION ALL
    SELECT days.request_day, feature, bin, 0, 0, share
    FROM shares, (SELECT DISTINCT request_day FROM bins WHERE request_day IS NOT NULL) days
    WHERE shares.request_day IS NULL
), paired AS (
    SELECT request_day, feature, sum(n) AS n, greatest(sum(p), 1e-4) AS p, greatest(sum(q), 1e-4) AS q
    FROM sides GROUP BY request_day, feature, bin
)
SELECT request_day, feature, CAST(sum(n) AS BIGINT) AS record_count,
       if(EXISTS (FROM trained), sum((p - q) * ln(p / q)), NULL) AS psi
FROM paired GROUP BY request_day, feature
"""
