"""Parse the date formats found in bookings and derive calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.binding import let

_MONTH_FIRST_PATTERN = r"\A(?:0?[1-9]|1[0-2])([/-])[0-9]{1,2}\1[1-9][0-9]{3}\z"
_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}([/-])[0-9]{1,2}\1[1-9][0-9]{3}\z"
_YEAR_FIRST_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}\z"

# English month names in calendar order.
_MONTHS = "january february march april may june july august september october november december".split()
_TIME_OF_DAY_PATTERN = (
    r"(?:(?<=\d)t|\b)(?:\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:\s*[ap]\.?m\b\.?)?|\d{1,2}\s*[ap]\.?m\b\.?)"
    r"(?:\s*(?:z|utc|gmt|[a-z]{1,2}[sd]t|[cew]et)\b)?(?:\s*[+-]\d{2}(?::?\d{2})?)?"
)
_FILLER_PATTERN = (
    r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
    r"|\b(?:at|of|on|the)\b|(?<=\d)(?:st|nd|rd|th)\b"
)


def parse_date(text: Column) -> Column:
    """Parse a numeric date with a four-digit year, or return null. Surrounding spaces are ignored.

    The first format that yields a valid date is used: month first, then year first (with dashes),
    then day first. So `9/5/2023` is 5 September and `13/01/2024` is 13 January. A column that is
    already a date passes through.
    """
    text = F.trim(text.cast("string"))
    year = F.substring(text, -4, 4)
    leading_fields = F.substring_index(F.replace(text, F.lit("/"), F.lit("-")), "-", 2)
    swapped_fields = F.substring_index(leading_fields, "-", -1), F.substring_index(
        leading_fields, "-", 1
    )
    # A day that is out of range for its month is not a valid month either, so only one format needs to be tried.
    iso_date = (
        F.when(text.rlike(_MONTH_FIRST_PATTERN), F.concat_ws("-", year, leading_fields))
        .when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_DAY_FIRST_PATTERN), F.concat_ws("-", year, *swapped_fields))
    )
    return iso_date.try_cast("date")


def parse_free_form_date(text: Column, base_year: int = 1969) -> Column:
    """Parse a free-form date string, or return null.

    In addition to the `parse_date` formats, this accepts English month and weekday names, ordinals,
    any punctuation, `YYYYMMDD`, and times of day, which are dropped. Two-digit years map to the 100-year
    window starting at `base_year`. Day, month and year are all required; none defaults to the current date.
    """
    normalized = F.regexp_replace(
        F.lower(text), f"{_TIME_OF_DAY_PATTERN}|{_FILLER_PATTERN}", " "
    )
    normalized = F.regexp_replace(
        normalized, r"\A\s*(\d{4})(\d{2})(\d{2})(?:t?\d{4,6}z?)?\s*\z", "$1 $2 $3"
    )
    tokens = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|[0-9]+"), 0)
    return let(
        tokens,
        lambda t: F.when(
            F.size(t) == 3, _parse_date_tokens(t[0], t[1], t[2], base_year)
        ),
    )


def parse_any_date(text: Column) -> Column:
    """Parse a date with the strict parser, falling back to the free-form parser."""
    return F.coalesce(parse_date(text), parse_free_form_date(text))


def calendar_features(date: Column) -> dict[str, Column]:
    """Return month (1-12), day of week (Monday = 0), a 0/1 weekend flag and quarter (1-4), keyed by column name."""
    return {
        "month": F.month(date),
        "day_of_week": F.weekday(date),
        "is_weekend": (F.weekday(date) >= 5).cast("int"),
        "quarter": F.quarter(date),
    }


def format_date(date: Column) -> Column:
    """Format a date as MM/DD/YYYY."""
    return F.date_format(date, "MM/dd/yyyy")


def _parse_date_tokens(
    first: Column, second: Column, third: Column, base_year: int
) -> Column:
    month_names = F.lit(_MONTHS)

    def try_make_date(year: Column, month: Column, day: Column) -> Column:
        expanded_year = base_year + F.pmod(year.try_cast("int") - base_year, F.lit(100))
        full_year = F.when(
            year.rlike(r"\A\d\d\z"), expanded_year.cast("string")
        ).otherwise(year)
        month_position = F.array_position(
            F.transform(month_names, lambda name: name.startswith(month)), True
        )
        month_number = F.when(
            F.length(month) >= 3, month_position.cast("string")
        ).otherwise(month)
        iso_date = F.concat_ws("-", full_year, month_number, day)
        return F.when(iso_date.rlike(_YEAR_FIRST_PATTERN), iso_date.try_cast("date"))

    return F.coalesce(
        try_make_date(third, first, second),
        try_make_date(third, second, first),
        try_make_date(first, second, third),
    )
