"""Independent DuckDB reference queries for the `dashboard` plans."""

from __future__ import annotations

from farelane.plans.shared_sql import finite_or_null_sql

_FLIGHTS_WITH_IQR_BOUNDS = """
SELECT * FROM flights JOIN (
    SELECT flight_type, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median_price,
           quantile_cont(price, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM flights WHERE isfinite(price) GROUP BY flight_type
) USING (flight_type)
WHERE isfinite(price)
"""

PRICE_BOX_STATS = f"""
SELECT flight_type, count(*) AS fare_count, q1, median_price, q3,
       min(price) FILTER (price BETWEEN low AND high) AS whisker_low,
       max(price) FILTER (price BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (price NOT BETWEEN low AND high) AS outlier_count
FROM ({_FLIGHTS_WITH_IQR_BOUNDS}) GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
SELECT travel_code, user_code, origin, destination, flight_type, flight_date, price,
       if(price < low, 'low', 'high') AS side, if(price < low, low, high) AS fence
FROM ({_FLIGHTS_WITH_IQR_BOUNDS}) WHERE price NOT BETWEEN low AND high
"""

AGE_HISTOGRAM = """
SELECT gender, age - (age % 5 + 5) % 5 AS age_from, count(*) AS user_count
FROM users WHERE gender IS NOT NULL AND age IS NOT NULL GROUP BY ALL
"""

ROUTE_RANKING = """
SELECT origin, destination, origin || ' -> ' || destination AS route, count(*) AS flight_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, origin, destination) AS INTEGER) AS route_rank
FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination
"""

TOP_ROUTES = f"SELECT * FROM ({ROUTE_RANKING}) WHERE route_rank <= 10"

PLACE_AVG_PRICE = f"SELECT place, avg({finite_or_null_sql('price')}) AS avg_price FROM hotels WHERE place IS NOT NULL GROUP BY ALL"

DASHBOARD_INSIGHTS = f"""
SELECT 'price_by_class' AS chart, flight_type AS series,
       unnest(['q1', 'median_price', 'q3', 'whisker_low', 'whisker_high']) AS caption,
       unnest([q1, median_price, q3, whisker_low, whisker_high]) AS amount
FROM ({PRICE_BOX_STATS})
UNION ALL SELECT 'age_by_gender', gender, CAST(age_from AS VARCHAR), user_count FROM ({AGE_HISTOGRAM})
UNION ALL SELECT 'top_routes', CAST(route_rank AS VARCHAR), route, flight_count FROM ({TOP_ROUTES})
UNION ALL SELECT 'hotel_price', 'all', place, avg_price FROM ({PLACE_AVG_PRICE})
"""


def _field_options_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{column}' AS field_name, CAST({column} AS VARCHAR) AS option_text,
           row_number() OVER (ORDER BY {column}) AS option_rank
    FROM (SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL)"""


FORM_OPTIONS = " UNION ALL ".join(
    [
        *(
            _field_options_sql("flights", column)
            for column in ("origin", "flight_type", "agency")
        ),
        *(_field_options_sql("users", column) for column in ("user_code", "gender")),
        _field_options_sql("hotels", "place"),
    ]
)

DESTINATION_OPTIONS = """
SELECT o.origin, d.destination,
       CAST(row_number() OVER (PARTITION BY o.origin ORDER BY d.destination) AS INTEGER) AS option_rank,
       (SELECT count(*) FROM flights f WHERE f.origin = o.origin AND f.destination = d.destination) AS flight_count
FROM (SELECT DISTINCT origin FROM flights) o
JOIN (SELECT DISTINCT destination FROM flights) d ON o.origin <> d.destination
"""
