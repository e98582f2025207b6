"""Independent DuckDB SQL reference queries for the `travellers` plans that do not fit a model."""

from __future__ import annotations

from farelane.plans.bookings_sql import HOTEL_PROFILES
from farelane.plans.shared_sql import (
    finite_or_null_sql,
    feature_value_sql,
    weighted_term_sql,
)

_NUMERIC_FEATURES = tuple(
    """age total_flights avg_flight_price avg_flight_distance avg_flight_time pct_first_class pct_economic
    n_unique_routes n_unique_agencies total_hotel_stays avg_hotel_price avg_stay_days avg_total_spend
    n_unique_places""".split()
)

USER_LOOKUP = """
SELECT user_code, user_name, company, age FROM users WHERE user_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY row_no) = 1
"""

FLIGHT_PROFILES = f"""
SELECT user_code, count(travel_code) AS total_flights, avg({finite_or_null_sql("price")}) AS avg_flight_price,
       avg({finite_or_null_sql("distance_km")}) AS avg_flight_distance, avg({finite_or_null_sql("flight_hours")}) AS avg_flight_time,
       count(*) FILTER (flight_type = 'firstClass') / count(*) AS pct_first_class,
       count(*) FILTER (flight_type = 'economic') / count(*) AS pct_economic,
       count(DISTINCT origin) AS n_unique_routes, count(DISTINCT agency) AS n_unique_agencies
FROM flights WHERE user_code IS NOT NULL GROUP BY user_code
"""

USER_FEATURES = f"""
SELECT row_no, user_code, company, gender, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _NUMERIC_FEATURES)}
FROM users LEFT JOIN ({FLIGHT_PROFILES}) USING (user_code) LEFT JOIN ({HOTEL_PROFILES}) USING (user_code)
"""


def _standardize_sql(name: str) -> str:
    z_score = f"({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()"
    return f"if(min({name}) OVER () = max({name}) OVER (), 0, {z_score})"


USER_FEATURE_VECTORS = f"""
SELECT row_no, gender, CAST(count(DISTINCT company) OVER () + 14 AS INTEGER) AS vector_size,
       CAST(if(company IS NULL, NULL, dense_rank() OVER (ORDER BY company NULLS LAST) - 1) AS INTEGER) AS company_slot,
       [{", ".join(map(_standardize_sql, _NUMERIC_FEATURES))}] AS scaled
FROM ({USER_FEATURES}) WHERE gender IS NOT NULL
"""

CLASSIFY_USERS = f"""
WITH terms AS (
    SELECT *, unnest((SELECT list(gender_weights) FROM gender_weights)) AS w FROM ({USER_FEATURES})
), scores AS (
    SELECT row_no, w.gender AS class_name, sum({weighted_term_sql(feature_value_sql(("company",), _NUMERIC_FEATURES))}) AS score,
           first_value(score) OVER (PARTITION BY row_no ORDER BY round(score, 9) DESC, w.gender) AS best_score
    FROM terms r GROUP BY row_no, w.gender
)
SELECT row_no, user_code, gender, first(class_name ORDER BY round(score, 9) DESC, class_name) AS predicted_gender,
       1 / sum(exp(score - best_score)) AS top_probability
FROM users LEFT JOIN scores USING (row_no) GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT gender AS actual, predicted_gender AS predicted, count(*) AS row_count
FROM ({CLASSIFY_USERS}) WHERE gender IS NOT NULL GROUP BY ALL
"""

_CLASS_METRICS_CTES = f"""
WITH labelled AS MATERIALIZED (SELECT * FROM ({CLASSIFY_USERS}) WHERE gender IS NOT NULL),
counted AS (
    SELECT class_name, (SELECT count(*) FROM labelled WHERE gender = class_name) AS support_rows,
           (SELECT count(*) FROM labelled WHERE predicted_gender = class_name) AS predicted,
           (SELECT count(*) FROM labelled WHERE gender = class_name AND predicted_gender = class_name) AS correct
    FROM (SELECT gender AS class_name FROM labelled UNION SELECT predicted_gender FROM labelled)
), classes AS (
    SELECT *, if(correct = 0, 0, correct / predicted) AS p, if(correct = 0, 0, correct / support_rows) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counted
)
"""

CLASSIFICATION_METRICS = f"""
{_CLASS_METRICS_CTES}
SELECT CAST(coalesce(sum(support_rows), 0) AS BIGINT) AS labelled_rows, sum(correct) / sum(support_rows) AS accuracy,
       avg(p) AS macro_precision, avg(r) AS macro_recall, avg(f) AS macro_f1,
       max(support_rows) / sum(support_rows) AS baseline, round(accuracy, 4) <= baseline + 0.03 AS near_baseline
FROM classes
"""

CLASSIFICATION_REPORT = f"""
{_CLASS_METRICS_CTES}
SELECT 'class' AS row_kind, class_name, p AS precision_score, r AS recall_score, f AS f1_score, support_rows
FROM classes
UNION ALL
SELECT 'macro', NULL, avg(p), avg(r), avg(f), CAST(sum(support_rows) AS BIGINT) FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted', NULL, weighted_avg(p, support_rows), weighted_avg(r, support_rows), weighted_avg(f, support_rows),
       CAST(sum(support_rows) AS BIGINT)
FROM classes HAVING count(*) > 0
"""
