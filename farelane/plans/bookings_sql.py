"""Independent DuckDB reference queries for the `bookings` plans."""

from __future__ import annotations

from farelane.plans.shared_sql import parse_date_sql, finite_or_null_sql

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"


def _csv_files_sql(dataset: str) -> str:
    """Build SQL that parses each CSV file into its `header` and data `records`, as lists of fields."""
    return rf"""
    SELECT file_id, coalesce(lines[1], []) AS header, lines[2:] AS records
    FROM (
        SELECT file_id, [
            [if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)
             FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)]
            FOR line IN regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''), '\r?\n')
            IF line <> ''
        ] AS lines
        FROM csv_files WHERE dataset = '{dataset}'
    )"""


def _text_field_sql(column: str) -> str:
    field = f"record[list_position(header, '{column}')]"
    return f"(CASE WHEN {field} NOT IN {_NULL_TOKENS} THEN {field} END)"


def _integer_field_sql(column: str) -> str:
    return f"TRY_CAST(regexp_extract({_text_field_sql(column)}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def _double_field_sql(column: str) -> str:
    return finite_or_null_sql(
        f"TRY_CAST(regexp_extract({_text_field_sql(column)}, '^ *([0-9.eE+-]+) *$', 1) AS DOUBLE)"
    )


def _records(dataset: str) -> str:
    return f"(SELECT file_id, header, unnest(records) AS record FROM ({_csv_files_sql(dataset)}))"


LOAD_FLIGHTS_CSV = f"""
SELECT file_id, {_integer_field_sql("travelCode")} AS travel_code, {_integer_field_sql("userCode")} AS user_code,
       {_text_field_sql("from")} AS origin, {_text_field_sql("to")} AS destination, {_text_field_sql("flightType")} AS flight_type,
       {_double_field_sql("price")} AS price, {_double_field_sql("time")} AS flight_hours, {_double_field_sql("distance")} AS distance_km,
       {_text_field_sql("agency")} AS agency, {parse_date_sql(_text_field_sql("date"))} AS flight_date
FROM {_records("flights")}
"""

LOAD_HOTELS_CSV = f"""
SELECT file_id, {_integer_field_sql("travelCode")} AS travel_code, {_integer_field_sql("userCode")} AS user_code,
       {_text_field_sql("name")} AS hotel_name, {_text_field_sql("place")} AS place, {_integer_field_sql("days")} AS stay_days,
       {_double_field_sql("price")} AS price, {_double_field_sql("total")} AS total, {parse_date_sql(_text_field_sql("date"))} AS stay_date
FROM {_records("hotels")}
"""

LOAD_USERS_CSV = f"""
SELECT file_id, {_integer_field_sql("code")} AS user_code, {_text_field_sql("company")} AS company, {_text_field_sql("name")} AS user_name,
       {_text_field_sql("gender")} AS gender, {_integer_field_sql("age")} AS age
FROM {_records("users")}
"""

VALIDATE_FLIGHT_FILES = f"""
SELECT file_id,
       [name FOR name IN ['travelCode', 'userCode', 'from', 'to', 'flightType', 'price', 'time', 'distance',
                          'agency', 'date'] IF NOT list_contains(header, name)] AS missing_columns,
       len(records) AS data_rows,
       data_rows * len(header)
           - len([f FOR f IN flatten([r[:len(header)] FOR r IN records]) IF f NOT IN {_NULL_TOKENS}]) AS null_cells,
       CASE WHEN len(missing_columns) > 0 THEN 'missing_columns' WHEN null_cells > 0 THEN 'missing_values'
            WHEN data_rows < 1000 THEN 'too_few_rows' ELSE 'passed' END AS verdict
FROM ({_csv_files_sql("flights")})
"""


def _missing_counts_sql(table: str) -> str:
    is_missing = "COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan')"
    return f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS total_rows, missing_rows
    FROM (UNPIVOT (SELECT count(CASE WHEN {is_missing} THEN 1 END) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE missing_rows)"""


MISSING_VALUE_REPORT = f"""
SELECT *, missing_rows = 0 AS column_ok,
       max(missing_rows) OVER (PARTITION BY table_name) = 0 AND total_rows >= 1000 AS table_ok
FROM ({_missing_counts_sql("users")} UNION ALL {_missing_counts_sql("flights")} UNION ALL {_missing_counts_sql("hotels")})
"""

BOOKING_LINK_AUDIT = """
SELECT 'flight_unknown_user' AS check_name, count(*) AS examined,
       count(*) FILTER (NOT EXISTS (FROM users u WHERE u.user_code = f.user_code)) AS violations
FROM flights f WHERE user_code IS NOT NULL
UNION ALL
SELECT 'stay_unknown_user', count(*), count(*) FILTER (NOT EXISTS (FROM users u WHERE u.user_code = h.user_code))
FROM hotels h WHERE user_code IS NOT NULL
UNION ALL
SELECT 'stay_without_flight', count(*),
       count(*) FILTER (NOT EXISTS (FROM flights f WHERE f.user_code = h.user_code AND f.travel_code = h.travel_code))
FROM hotels h WHERE user_code IS NOT NULL AND travel_code IS NOT NULL
UNION ALL
SELECT 'user_code_repeated', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM users WHERE user_code IS NOT NULL GROUP BY user_code)
UNION ALL
SELECT 'place_several_hotels', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT hotel_name) AS n FROM hotels WHERE place IS NOT NULL GROUP BY place)
"""

PARSE_FLIGHT_DATES = f"""
SELECT flight_date AS date_text, count(*) AS flight_rows, {parse_date_sql("flight_date")} AS parsed_date,
       strftime(parsed_date, '%m/%d/%Y') AS display_date
FROM flights WHERE flight_date IS NOT NULL GROUP BY flight_date
"""

TRIP_COSTS = f"""
WITH legs AS (
    SELECT travel_code, user_code, count(*) AS n, sum({finite_or_null_sql("price")}) AS cost,
           min({parse_date_sql("flight_date")}) AS earliest, max({parse_date_sql("flight_date")}) AS latest
    FROM flights GROUP BY ALL
), stays AS (
    SELECT travel_code, user_code, count(*) AS n, sum({finite_or_null_sql("total")}) AS cost,
           min({parse_date_sql("stay_date")}) AS earliest, max({parse_date_sql("stay_date")}) AS latest
    FROM hotels GROUP BY ALL
)
SELECT travel_code, user_code, coalesce(legs.n, 0) AS leg_count, coalesce(stays.n, 0) AS stay_count,
       coalesce(legs.cost, 0) AS flight_cost, coalesce(stays.cost, 0) AS hotel_cost,
       flight_cost + hotel_cost AS trip_cost,
       least(legs.earliest, stays.earliest) AS first_date, greatest(legs.latest, stays.latest) AS last_date
FROM legs FULL JOIN stays USING (travel_code, user_code)
WHERE travel_code IS NOT NULL AND user_code IS NOT NULL
"""

UPSERT_FLIGHT_LEGS = f"""
SELECT travel_code, origin, destination, user_code, flight_date, price, loaded_at
FROM (SELECT * REPLACE ({finite_or_null_sql("price")} AS price) FROM flights)
WHERE travel_code IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY travel_code, origin, destination
    ORDER BY loaded_at DESC, price DESC NULLS LAST, user_code DESC NULLS LAST, flight_date DESC NULLS LAST
) = 1
"""

HOTEL_PROFILES = f"""
SELECT user_code, count(travel_code) AS total_hotel_stays, avg({finite_or_null_sql("price")}) AS avg_hotel_price,
       avg(stay_days) AS avg_stay_days, avg({finite_or_null_sql("total")}) AS avg_total_spend,
       count(DISTINCT place) AS n_unique_places, max(loaded_at) AS last_loaded_at
FROM hotels WHERE user_code IS NOT NULL GROUP BY user_code
"""
