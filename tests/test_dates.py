"""Tests for date parsing, using Python's datetime module as the reference."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from farelane.functions.dates import calendar_features, parse_date, parse_free_form_date
from farelane.plans.bookings import parse_free_form_dates
from tests.support import evaluate_column_function, to_sorted_tuples, write_tables

NUMERIC_DATE_FORMATS = ("%m/%d/%Y", "%m-%d-%Y", "%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y")

HUMAN_DATE_FORMATS = (
    "%B %d, %Y",
    "%d %b %Y",
    "%d-%b-%y",
    "%A, %d %B %Y",
    "%a %b %d 14:05:09 UTC %Y",
    "%m/%d/%y",
    "%m.%d.%Y",
    "%Y/%m/%d",
    "%Y%m%d",
    "%Y-%m-%dT23:59:01Z",
    "%Y-%m-%d 08:15:00.250+02:00",
    "%m/%d/%Y 7:30 PM",
)


def parse_first_matching_format(text: str) -> date | None:
    for date_format in NUMERIC_DATE_FORMATS:
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def test_parse_date_uses_first_format_that_yields_valid_date(spark):
    parts = ["0", "1", "02", "9", "12", "13", "28", "29", "30", "31", "32"]
    date_strings = [
        template.format(first, second, year)
        for first, second, year in itertools.product(
            parts, parts, ["1900", "2000", "2023", "2024"]
        )
        for template in (
            "{0}/{1}/{2}",
            "{0}-{1}-{2}",
            "{2}-{0}-{1}",
            "{2}/{0}/{1}",
            "{0}/{1}-{2}",
        )
    ]
    assert evaluate_column_function(spark, parse_date, date_strings) == [
        parse_first_matching_format(text) for text in date_strings
    ]


def test_parse_date_returns_null_for_unsupported_input(spark):
    date_strings = [
        None,
        "",
        "junk",
        "09/26/19",
        "09/26/0999",
        "09/26/2019 10:00",
        "\t09/26/2019",
        "2019",
        "٠٩/٢٦/٢٠١٩",
    ]
    assert evaluate_column_function(spark, parse_date, date_strings) == [None] * len(
        date_strings
    )


def test_calendar_features_start_the_week_on_monday(spark):
    days = [date(2019, 9, 28) + timedelta(days=offset) for offset in range(370)]
    actual = evaluate_column_function(
        spark,
        lambda date_col: F.array(*calendar_features(date_col).values()),
        days,
        "date",
    )
    assert actual == [
        [day.month, day.weekday(), day.weekday() > 4, (day.month + 2) // 3]
        for day in days
    ]


def test_dates_round_trip_through_human_readable_formats(spark):
    days = [
        date(1969, 1, 1) + timedelta(days=offset) for offset in range(0, 36_500, 367)
    ]
    cases = [
        (day.strftime(date_format), day)
        for day in days
        for date_format in HUMAN_DATE_FORMATS
    ]
    cases += [
        ("the 3rd of Sept. 2023 at 5pm", date(2023, 9, 3)),
        ("31.12.22", date(2022, 12, 31)),
    ]
    date_strings = [text for text, _ in cases]
    assert (
        list(
            zip(
                date_strings,
                evaluate_column_function(spark, parse_free_form_date, date_strings),
                strict=True,
            )
        )
        == cases
    )


def test_parse_free_form_date_returns_null_for_incomplete_or_invalid_dates(spark):
    date_strings = [
        None,
        "",
        "tbd",
        "tomorrow",
        "March 2023",
        "March 5",
        "February 30, 2023",
        "Smarch 1 2023",
        "1 2 3 2023",
    ]
    assert evaluate_column_function(spark, parse_free_form_date, date_strings) == [
        None
    ] * len(date_strings)


def test_free_form_report_includes_parse_method_per_date_string(spark, tmp_path):
    date_strings = ["01/02/2023", "01/02/2023", "2 Jan 2023", "soon", None]
    data_dir = write_tables(
        tmp_path, flights=[{"flight_date": text} for text in date_strings]
    )
    assert to_sorted_tuples(parse_free_form_dates(spark, data_dir)) == [
        ("01/02/2023", 2, date(2023, 1, 2), "strict"),
        ("2 Jan 2023", 1, date(2023, 1, 2), "free_form"),
        ("soon", 1, None, "unreadable"),
    ]
