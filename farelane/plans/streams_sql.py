"""DuckDB SQL batch reference queries for the final output tables of `streams`."""

from __future__ import annotations

from farelane.plans.bookings_sql import LOAD_FLIGHTS_CSV, VALIDATE_FLIGHT_FILES
from farelane.plans.fare_serving_sql import SCORED_RECORDS, REQUEST_RECORDS
from farelane.plans.recommendations_sql import STATE_CTES

PRICE_ANSWERS = f"SELECT request_id, record_index, endpoint, predicted_price, error_code FROM ({SCORED_RECORDS})"

REQUEST_OUTCOMES = f"""
SELECT date_trunc('hour', received_at) AS hour_start, endpoint, coalesce(error_code, 'ok') AS outcome,
       count(*) AS record_count, count(DISTINCT request_id) AS request_count
FROM ({REQUEST_RECORDS}) GROUP BY ALL
"""

PLACE_ANSWERS = f"""
{STATE_CTES},
wanted AS (SELECT DISTINCT request_id, user_code, coalesce(top_n, 3) AS top_n FROM place_requests)
SELECT request_id, place_rank, user_code, place, score, basis
FROM wanted JOIN ranked USING (user_code) WHERE place_rank <= top_n
UNION ALL
SELECT request_id, popularity_rank, user_code, place, NULL, 'popular'
FROM wanted ANTI JOIN stays USING (user_code) JOIN places ON popularity_rank <= top_n
"""

STORED_FLIGHT_FILES = f"""
SELECT files.file_id, verdict, count(loaded.file_id) AS stored_rows, sum(price) AS total_price,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM ({VALIDATE_FLIGHT_FILES}) files
LEFT JOIN ({LOAD_FLIGHTS_CSV}) loaded ON loaded.file_id = if(verdict = 'passed', files.file_id, NULL)
GROUP BY ALL
"""
