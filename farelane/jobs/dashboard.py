"""Job that refreshes the dashboard's chart tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators import insights
from farelane.session import run_concurrently
from farelane.storage.versions import publish_atomically

_BOX_PLOT_STATS = [*insights.QUARTILES, "whisker_low", "whisker_high"]


def refresh_charts(
    users: DataFrame, flights: DataFrame, hotels: DataFrame, output: str
) -> DataFrame:
    """Replace the four chart tables in `output/charts` and return the union of their data points.

    Each table has `series`, `caption` and `amount` columns; the result adds a `chart` column.
    """
    box_stats, routes = run_concurrently(
        flights.sparkSession,
        [
            lambda: insights.fare_box_plot_stats(flights),
            lambda: insights.busiest_routes(flights),
        ],
    )
    unpivoted_stats = box_stats.unpivot("flight_type", _BOX_PLOT_STATS, "mark", "price")
    charts = {
        "price_by_class": _to_chart_points(
            unpivoted_stats, "flight_type", "mark", "price"
        ),
        "age_by_gender": _to_chart_points(
            insights.age_bins(users), "gender", "age_from", "user_count"
        ),
        "top_routes": _to_chart_points(routes, "route_rank", "route", "flight_count"),
        "hotel_price": _to_chart_points(
            insights.avg_hotel_prices(hotels), F.lit("all"), "place", "avg_price"
        ),
    }
    published = publish_atomically(charts, f"{output}/charts")
    return reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias("chart"), "*") for name, df in published.items()],
    )


def _to_chart_points(
    df: DataFrame, series_col: Column | str, caption_col: str, amount_col: str
) -> DataFrame:
    column_types = {"series": "string", "caption": "string", "amount": "double"}
    points = df.select(series_col, caption_col, amount_col).toDF(*column_types)
    return points.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )
