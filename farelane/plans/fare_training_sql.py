"""Independent DuckDB reference queries for the `fare_training` plans that do not fit a model."""

from __future__ import annotations

from farelane.plans.shared_sql import parse_date_sql, finite_or_null_sql

CATEGORICAL_FEATURES = ("origin", "destination", "flight_type", "agency")
NUMERIC_FEATURES = (
    "flight_hours",
    "distance_km",
    "month",
    "day_of_week",
    "is_weekend",
    "quarter",
    "distance_per_hour",
)

CALENDAR_COLUMNS = """
CAST(month(flight_date) AS INTEGER) AS month, CAST(isodow(flight_date) - 1 AS INTEGER) AS day_of_week,
CAST(isodow(flight_date) > 5 AS INTEGER) AS is_weekend, CAST(quarter(flight_date) AS INTEGER) AS quarter
"""

FLIGHT_FEATURES = f"""
WITH cleaned AS (
    SELECT travel_code, user_code, origin, destination, flight_type, {finite_or_null_sql("price")} AS price,
           {finite_or_null_sql("flight_hours")} AS flight_hours, {finite_or_null_sql("distance_km")} AS distance_km, agency,
           {parse_date_sql("flight_date")} AS flight_date
    FROM flights
), derived AS (
    SELECT *, {CALENDAR_COLUMNS}, origin || ' -> ' || destination AS route,
           coalesce(distance_km / nullif(flight_hours, 0),
                    (SELECT median(distance_km / nullif(flight_hours, 0)) FROM cleaned)) AS distance_per_hour
    FROM cleaned
)
SELECT *, price IS NOT NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES)} AS usable
FROM derived
"""


def _categorical_slots_sql(index: int, name: str) -> str:
    return f"SELECT {index}, '{name}', {name}, NULL, NULL, count(*) FROM usable_rows GROUP BY {name}"


def _numeric_slot_sql(index: int, name: str) -> str:
    scale = f"if(min({name}) = max({name}), 1, stddev_pop({name}))"
    return f"SELECT {index}, '{name}', NULL, avg({name}), {scale}, count(*) FROM usable_rows HAVING count(*) > 0"


_SLOT_QUERIES = [
    *(
        _categorical_slots_sql(index, name)
        for index, name in enumerate(CATEGORICAL_FEATURES)
    ),
    *(
        _numeric_slot_sql(index, name)
        for index, name in enumerate(NUMERIC_FEATURES, len(CATEGORICAL_FEATURES))
    ),
]

PRICE_ENCODING = f"""
WITH usable_rows AS MATERIALIZED (SELECT * FROM ({FLIGHT_FEATURES}) WHERE usable)
SELECT CAST(row_number() OVER (ORDER BY turn, category) - 1 AS INTEGER) AS slot, * EXCLUDE (turn)
FROM ({" UNION ALL ".join(_SLOT_QUERIES)}) slots(turn, feature, category, center, spread, fitted_rows)
"""

_ONE_HOT_SLOTS = [
    f"(SELECT slot FROM layout WHERE feature = '{name}' AND category = r.{name})"
    for name in CATEGORICAL_FEATURES
]
_SCALED_FEATURES = [
    f"(SELECT (r.{name} - center) / spread FROM layout WHERE feature = '{name}') z_{name}"
    for name in NUMERIC_FEATURES
]


def encode_features_sql(source_sql: str, select_list: str) -> str:
    """Build SQL that selects `select_list`, followed by the one-hot indices and standardized numeric features."""
    return f"""
    WITH layout AS MATERIALIZED ({PRICE_ENCODING})
    SELECT * REPLACE ([slot FOR slot IN hot_slots IF slot IS NOT NULL] AS hot_slots)
    FROM (SELECT {select_list}, [{", ".join(_ONE_HOT_SLOTS)}] AS hot_slots, {", ".join(_SCALED_FEATURES)} FROM ({source_sql}) r)
    """


PRICE_FEATURE_VECTORS = encode_features_sql(
    f"SELECT * FROM ({FLIGHT_FEATURES}) WHERE usable",
    "travel_code, flight_date, price, (SELECT CAST(count(*) AS INTEGER) FROM layout) AS vector_size",
)
