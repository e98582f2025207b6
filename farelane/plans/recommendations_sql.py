"""Brute-force DuckDB SQL reference queries for `recommendations`."""

from __future__ import annotations

from farelane.plans.fare_serving_sql import ROUTE_FARE_GRID
from farelane.plans.shared_sql import finite_or_null_sql
from farelane.plans.travellers_sql import USER_LOOKUP


def _state_ctes_sql(booking_filter: str = "true") -> str:
    """Build the WITH clause that defines the recommender CTEs, from `stays` through `offers`."""
    return f"""
    WITH bookings AS (SELECT * REPLACE ({finite_or_null_sql("price")} AS price) FROM hotels WHERE {booking_filter}),
    stays AS (
        SELECT user_code, place, count(*) AS n FROM bookings
        WHERE user_code IS NOT NULL AND place IS NOT NULL GROUP BY ALL
    ), places AS (
        SELECT place, CAST(sum(n) AS BIGINT) AS stay_count, count(*) AS visitors, sqrt(sum(n * n)) AS length,
               CAST(row_number() OVER (ORDER BY sum(n) DESC, place) AS INTEGER) AS popularity_rank
        FROM stays GROUP BY place
    ), pairs AS (
        SELECT a.place, b.place AS other_place, count(*) AS shared_visitors,
               sum(a.n * b.n) / any_value(p.length * q.length) AS similarity
        FROM stays a JOIN stays b USING (user_code)
        JOIN places p ON p.place = a.place JOIN places q ON q.place = b.place
        GROUP BY ALL
    ), place_prices AS (
        SELECT place, avg_price, min(avg_price) OVER () AS lo, max(avg_price) OVER () AS hi,
               (avg_price - lo) / if(hi = lo, 1, hi - lo) AS scaled
        FROM (SELECT place, avg(price) AS avg_price FROM bookings WHERE place IS NOT NULL GROUP BY ALL)
    ), user_prices AS (
        SELECT user_code, avg(price) AS paid FROM bookings WHERE user_code IS NOT NULL GROUP BY ALL
    ), unvisited AS (
        SELECT user_code, unnest((SELECT list(place) FROM places)) AS place FROM (SELECT DISTINCT user_code FROM stays)
        EXCEPT SELECT user_code, place FROM stays
    ), sums AS (
        SELECT user_code, other_place AS place, sum(n * similarity) AS total
        FROM stays JOIN pairs USING (place) GROUP BY ALL
    ), scores AS (
        SELECT user_code, place, coalesce(total, 0) AS collab_raw,
               coalesce(total / max(total) OVER (PARTITION BY user_code), 0) AS collab_score,
               if(paid IS NULL OR scaled IS NULL, 0,
                  1 - abs(least(greatest((paid - lo) / (hi - lo + 1e-9), 0), 1) - scaled)) AS affinity,
               0.7 * collab_score + 0.3 * affinity AS score
        FROM unvisited LEFT JOIN sums USING (user_code, place)
        JOIN place_prices USING (place) JOIN user_prices USING (user_code)
    ), ranked AS (
        SELECT user_code, {_PLACE_RANK} AS place_rank, place, score, 'hybrid' AS basis FROM scores
    ), offers AS (
        SELECT * FROM ranked WHERE place_rank <= 3 AND user_code IN (SELECT user_code FROM users)
        UNION ALL
        SELECT user_code, popularity_rank, place, NULL, 'popular'
        FROM (SELECT user_code FROM users WHERE user_code IS NOT NULL EXCEPT SELECT user_code FROM stays)
        JOIN places ON popularity_rank <= 3
    )"""


_PLACE_RANK = "CAST(row_number() OVER (PARTITION BY user_code ORDER BY round(score, 9) DESC, place) AS INTEGER)"
STATE_CTES = _state_ctes_sql()

INTERACTION_COUNTS = f"{STATE_CTES} SELECT user_code, place, n AS stays FROM stays"

USER_HISTORY = f"""
{STATE_CTES} SELECT user_code, string_agg(place, ', ' ORDER BY n DESC, place) AS visited FROM stays GROUP BY ALL
"""

STAY_COUNT_MATRIX = f"""
{STATE_CTES}
SELECT user_code, list(n ORDER BY place) AS stay_counts
FROM (SELECT * FROM stays UNION ALL SELECT *, 0 FROM unvisited) GROUP BY user_code
"""

USER_PLACE_COVERAGE = f"""
{STATE_CTES}
SELECT *, CASE visited_places WHEN 0 THEN 'cold' WHEN catalog_places THEN 'exhausted' ELSE 'active' END AS user_state
FROM (
    SELECT user_code, EXISTS (FROM users u WHERE u.user_code = everyone.user_code) AS in_users,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS stay_count, count(place) AS visited_places,
           (SELECT count(*) FROM places) AS catalog_places
    FROM (SELECT user_code FROM users WHERE user_code IS NOT NULL UNION SELECT user_code FROM stays) everyone
    LEFT JOIN stays USING (user_code) GROUP BY user_code
)
"""

RECOMMENDER_STATE = f"""
{STATE_CTES}
SELECT 'interactions' AS artifact, user_code, place, NULL AS other_place, CAST(n AS DOUBLE) AS amount FROM stays
UNION ALL SELECT 'place_similarity', NULL, place, other_place, similarity FROM pairs
UNION ALL SELECT 'place_avg_price', NULL, place, NULL, avg_price FROM place_prices
UNION ALL SELECT 'place_price_scaled', NULL, place, NULL, scaled FROM place_prices
UNION ALL SELECT 'user_avg_price', user_code, NULL, NULL, paid FROM user_prices
"""

RECOMMEND_PLACES = f"{STATE_CTES} SELECT * FROM offers"

PLACE_POPULARITY = f"""
{STATE_CTES}
SELECT place, stay_count, visitors, popularity_rank, avg_price, scaled AS scaled_price
FROM places JOIN place_prices USING (place)
"""

USER_BUDGETS = f"""
{STATE_CTES}
SELECT user_code, paid AS avg_price, CASE WHEN level < 0 THEN 0 WHEN level > 1 THEN 1 ELSE level END AS budget
FROM (SELECT *, (SELECT any_value((paid - lo) / (hi - lo + 1e-9)) FROM place_prices) AS level FROM user_prices)
"""

RECOMMENDATION_PRICES = f"""
{STATE_CTES} SELECT offers.*, avg_price AS nightly_price FROM offers JOIN place_prices USING (place)
"""

TRAVELLER_CARDS = f"""
{STATE_CTES}
SELECT user_code, user_name, company, age, coalesce(history.visited, '') AS visited,
       coalesce(offered, []) AS recommended, coalesce(prices, []) AS nightly_prices,
       history.visited IS NOT NULL AND user_code NOT IN (SELECT user_code FROM unvisited) AS been_everywhere
FROM ({USER_LOOKUP})
LEFT JOIN ({USER_HISTORY}) history USING (user_code)
LEFT JOIN (
    SELECT user_code, list(place ORDER BY place_rank) AS offered,
           list(coalesce(format('${{:,.2f}}', avg_price), 'n/a') ORDER BY place_rank) AS prices
    FROM offers JOIN place_prices USING (place) GROUP BY user_code
) USING (user_code)
"""

CHANGED_RECOMMENDATIONS = f"""
SELECT user_code, place_rank, earlier.place AS old_place, later.place AS new_place,
       CASE WHEN old_place IS NULL THEN 'added' WHEN new_place IS NULL THEN 'removed' ELSE 'replaced' END AS change_kind
FROM ({_state_ctes_sql("loaded_at < TIMESTAMP '2024-12-01'")} SELECT * FROM offers) earlier
FULL JOIN ({RECOMMEND_PLACES}) later USING (user_code, place_rank)
WHERE old_place IS DISTINCT FROM new_place
"""

SIMILAR_PLACES = f"""
{STATE_CTES}
SELECT *, CAST(row_number() OVER (PARTITION BY place ORDER BY round(similarity, 9) DESC, other_place) AS INTEGER)
          AS neighbour_rank
FROM (
    SELECT p.place, q.place AS other_place, coalesce(shared_visitors, 0) AS shared_visitors,
           coalesce(similarity, 0) AS similarity
    FROM places p JOIN places q ON p.place <> q.place
    LEFT JOIN pairs ON pairs.place = p.place AND pairs.other_place = q.place
)
"""

CANDIDATE_SCORES = f"""
{STATE_CTES}
SELECT * REPLACE (round(affinity, 9) AS affinity, 0.7 * collab_score + 0.3 * round(affinity, 9) AS score) FROM scores
"""

RECOMMENDER_PREVIEW = f"""
{STATE_CTES}
SELECT user_code, list(place ORDER BY place) AS visited, (SELECT count(*) FROM places) AS catalog_places,
       coalesce((SELECT list(place ORDER BY place_rank) FROM ranked
                 WHERE ranked.user_code = stays.user_code AND place_rank <= 3), []) AS recommended
FROM stays GROUP BY user_code ORDER BY user_code LIMIT 5
"""

RECOMMEND_FROM_NEIGHBOURS = f"""
{STATE_CTES}
SELECT user_code, {_PLACE_RANK} AS place_rank, place, score
FROM (
    SELECT user_code, place, 0.7 * total / max(total) OVER (PARTITION BY user_code) + 0.3 * round(affinity, 9) AS score
    FROM (
        SELECT user_code, other_place AS place, sum(n * similarity) AS total
        FROM stays JOIN ({SIMILAR_PLACES}) USING (place) WHERE neighbour_rank <= 10 AND similarity > 0 GROUP BY ALL
    ) JOIN scores USING (user_code, place)
)
QUALIFY place_rank <= 3
"""

RECOMMENDER_HIT_RATE = f"""
{_state_ctes_sql("loaded_at < TIMESTAMP '2024-07-01'")},
new_places AS (
    SELECT user_code, place FROM hotels
    WHERE loaded_at >= TIMESTAMP '2024-07-01' AND place IS NOT NULL AND user_code IN (SELECT user_code FROM stays)
    EXCEPT SELECT user_code, place FROM stays
), hits AS (
    SELECT strategy, min(place_rank) AS best_rank
    FROM (
        SELECT 'hybrid' AS strategy, user_code, place, place_rank FROM ranked
        UNION ALL
        SELECT 'popular', user_code, place, row_number() OVER (PARTITION BY user_code ORDER BY popularity_rank)
        FROM unvisited JOIN places USING (place)
    ) JOIN new_places USING (user_code, place)
    WHERE place_rank <= 3 GROUP BY strategy, user_code
)
SELECT strategy, evaluated_users, count(best_rank) AS hit_users, hit_users / nullif(evaluated_users, 0) AS hit_rate,
       coalesce(sum(1 / best_rank), 0) / nullif(evaluated_users, 0) AS mean_reciprocal_rank
FROM (SELECT unnest(['hybrid', 'popular']) AS strategy, count(DISTINCT user_code) AS evaluated_users FROM new_places)
LEFT JOIN hits USING (strategy) GROUP BY strategy, evaluated_users
"""

RECOMMENDATION_REACH = f"""
{STATE_CTES}
SELECT place, stay_count, visitors, popularity_rank, avg_price,
       count(*) FILTER (basis = 'hybrid') AS hybrid_offers, count(*) FILTER (basis = 'popular') AS popular_offers,
       count(*) FILTER (place_rank = 1) AS first_offers
FROM places JOIN place_prices USING (place) LEFT JOIN offers USING (place) GROUP BY ALL
"""

RECOMMENDED_TRIP_QUOTES = f"""
{STATE_CTES}
SELECT user_code, place_rank, place, home_city, agency, predicted_fare, avg_price AS nightly_price
FROM offers JOIN place_prices USING (place)
LEFT JOIN (
    SELECT user_code, origin AS home_city FROM flights WHERE origin IS NOT NULL GROUP BY user_code, origin
    QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY count(*) DESC, origin) = 1
) USING (user_code)
LEFT JOIN (
    SELECT origin AS home_city, destination AS place, agency, predicted_price AS predicted_fare
    FROM ({ROUTE_FARE_GRID}) WHERE flight_type = 'economic'
    QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY predicted_price, agency) = 1
) USING (home_city, place)
"""
