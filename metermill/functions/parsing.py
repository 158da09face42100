"""Parse timestamps and numbers from the mixed formats sent by meters and weather stations.

Strings are validated with a regular expression before being cast. Spark's cast alone is too
lenient: it accepts dates without a time, time zone suffixes, ``NaN`` and ``4f``.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    substr,
    substring,
    substring_index,
    when,
)

from metermill.domain import NULL_TOKENS

_ASCII_SPACE = " \t\n\x0b\x0c\r"
_ISO_TIME = r"(?!0000)\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?"
_SLASH_TIME = r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d?(?::\d\d?)?"
_NUMBER = r"[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?"
_PLAIN_NUMBER = r"-?\d++[.,]?\d*+"


class DateOrder(StrEnum):
    """How to resolve the day and month in an ambiguous date such as ``03/04/2023``."""

    DAY_FIRST = "day-first"
    """Day first if that gives a valid date, otherwise month first."""
    MONTH_FIRST = "month-first"
    """Month first if that gives a valid date, otherwise day first."""
    AS_METERED = "as-metered"
    """The meters' convention: month first if the time has seconds, otherwise day first."""


def is_full_match(text: Column, pattern: str, *, padded: bool = False) -> Column:
    """Return whether ``text`` fully matches ``pattern``; ``padded`` allows surrounding whitespace."""
    padding = r"\s*+" if padded else ""
    return text.rlike(rf"\A{padding}(?:{pattern}){padding}\z")


def parse_time(
    text: Column, *, padded: bool = True, date_order: DateOrder = DateOrder.DAY_FIRST
) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, or return null if it is not a valid date and time.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``, and slash dates followed by ``HH:mm``
    or ``HH:mm:ss``. Leading zeros are optional. The session time zone is ignored.
    """
    first, second = _split_slash_date(text)
    year_and_time = substring_index(text, "/", -1)
    month_and_day = when(
        _is_day_first(text, date_order), concat_ws("-", second, first)
    ).otherwise(concat_ws("-", first, second))
    iso_text = concat(
        substring(year_and_time, 1, 4),
        lit("-"),
        month_and_day,
        substr(year_and_time, lit(5)),
    )
    return (
        when(is_full_match(text, _ISO_TIME, padded=padded), text)
        .when(is_full_match(text, _SLASH_TIME, padded=padded), iso_text)
        .try_cast("timestamp_ntz")
    )


def time_format(text: Column, *, padded: bool = True) -> Column:
    """Return the name of the format that ``parse_time`` uses for ``text`` by default."""
    order = when(_is_day_first(text, DateOrder.DAY_FIRST), "day_first").otherwise(
        "month_first"
    )
    precision = when(_has_seconds(text), "_seconds").otherwise("")
    return (
        when(text.isNull(), "missing")
        .when(parse_time(text, padded=padded).isNull(), "unparsed")
        .when(text.contains("/"), concat(order, precision))
        .when(text.contains("T"), "iso_t")
        .otherwise("iso")
    )


def parse_number(text: Column) -> Column:
    """Parse a number with a decimal point or comma as a finite double, or return null."""
    normalized = replace(text, lit(","), lit("."))
    value = when(is_full_match(text, _NUMBER, padded=True), normalized).try_cast(
        "double"
    )
    return nullif(nullif(value, lit(float("inf"))), lit(float("-inf")))


def is_plain_number(text: Column) -> Column:
    """Return whether ``text`` is a number in meter format: no padding, plus sign or exponent."""
    return is_full_match(text, _PLAIN_NUMBER)


def null_if_missing(text: Column, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace ``text`` with null if it exactly matches one of ``null_tokens``."""
    return when(~text.isin(*null_tokens), text)


def _split_slash_date(text: Column) -> tuple[Column, Column]:
    first = btrim(substring_index(text, "/", 1), lit(_ASCII_SPACE))
    return first, substring_index(substring_index(text, "/", 2), "/", -1)


def _has_seconds(text: Column) -> Column:
    return substring_index(text, ":", 2) != text


def _is_day_first(text: Column, date_order: DateOrder) -> Column:
    # If the preferred month field is at most 12 and the date is still invalid, then the other
    # field is 0 or above 28 and cannot be a month either, so one comparison determines the order.
    first, second = _split_slash_date(text)
    match DateOrder(date_order):
        case DateOrder.DAY_FIRST:
            return second.try_cast("int") <= 12
        case DateOrder.MONTH_FIRST:
            return first.try_cast("int") > 12
        case DateOrder.AS_METERED:
            return ~_has_seconds(text)
