"""Column builders.  All are Spark built-ins, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding ASCII white space: space, tab, line feed, carriage return,
# form feed and vertical tab.
_ASCII_SPACE_EDGES = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits_to_long(c: str | Column) -> Column:
    """Every ASCII digit of the text, concatenated, as a bigint.

    NULL when the text has no digit or the number does not fit a bigint.
    Signs and decimal marks are dropped with everything else.
    """
    return F.regexp_replace(col(c), "[^0-9]", "").try_cast("bigint")


def has_ascii_digit(c: str | Column) -> Column:
    return col(c).rlike("[0-9]")


def trim_ascii_space(c: str | Column) -> Column:
    return F.regexp_replace(col(c), _ASCII_SPACE_EDGES, "")


def text_to_int(c: str | Column) -> Column:
    """The text as an int after trimming surrounding ASCII white space.

    Decimals ('2019.5'), words and out-of-range numbers give NULL.
    """
    return trim_ascii_space(c).try_cast("int")


def is_integer_text(c: str | Column) -> Column:
    """True when :func:`text_to_int` gives a value."""
    return text_to_int(c).isNotNull()


def first_word(c: str | Column) -> Column:
    """Text before the first space; all of it without one."""
    return F.substring_index(col(c), " ", 1)


def last_word(c: str | Column) -> Column:
    """Text after the last space; all of it without one."""
    return F.substring_index(col(c), " ", -1)


def whole_number_text(c: str | Column) -> Column:
    """Rounded half to even and grouped by thousands: 57266.67 -> '57,267'."""
    return F.format_number(col(c), 0)


def date_text_to_date(c: str | Column) -> Column:
    """A 'yyyy-MM-dd' text as a date; anything else gives NULL."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int")
    )


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


SITE_ROOT = "https://cars.example"


def normalize_offer_url(c: str | Column, site_root: str = SITE_ROOT) -> Column:
    """Absolute offer URL without query string or fragment.

    A link starting with '/' is made absolute with the site root, then
    everything from the first '?' or '#' is cut.
    """
    c = col(c)
    absolute = F.when(c.startswith("/"), F.concat(F.lit(site_root), c)).otherwise(c)
    return F.regexp_extract(absolute, r"^[^?#]*", 0)


def page_kind(url: str | Column) -> Column:
    """'search', 'offer' or 'other' from a landed page URL."""
    url = col(url)
    return (
        F.when(url.contains("/osobowe?page="), F.lit("search"))
        .when(url.contains("/osobowe/oferta/"), F.lit("offer"))
        .otherwise(F.lit("other"))
    )
