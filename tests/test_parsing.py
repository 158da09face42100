"""Test timestamp and number parsing against Python's built-in parsers. Malformed inputs are synthetic."""

import itertools
import re
from datetime import datetime
from functools import partial

import pytest

from metermill.functions.parsing import DateOrder, parse_number, parse_time, time_format
from tests.helpers import apply_column_function

PATTERNS = {
    "iso": "%Y-%m-%d %H:%M:%S",
    "day_first_seconds": "%d/%m/%Y %H:%M:%S",
    "day_first": "%d/%m/%Y %H:%M",
    "month_first_seconds": "%m/%d/%Y %H:%M:%S",
    "month_first": "%m/%d/%Y %H:%M",
    "iso_t": "%Y-%m-%dT%H:%M:%S",
}
PATTERNS_BY_DATE_ORDER = {
    DateOrder.DAY_FIRST: list(PATTERNS),
    DateOrder.MONTH_FIRST: list(reversed(PATTERNS)),
    DateOrder.AS_METERED: ["iso", "iso_t", "month_first_seconds", "day_first"],
}
DATE_FIELD_VALUES = ("0", "1", "02", "4", "12", "13", "29", "30", "31", "32")
TIMESTAMP_STRINGS = [
    date_part + time_part
    for a, b, year in itertools.product(
        DATE_FIELD_VALUES, DATE_FIELD_VALUES, ("2023", "2024", "0000")
    )
    for date_part in (f"{a}/{b}/{year}", f"{year}-{a}-{b}")
    for time_part in (" 2:5", " 23:59:59", "T02:30:0", " 24:00:00", " 1:60", " 1:00:60")
]


def parse_with_first_match(
    text: str, pattern_names: list[str]
) -> tuple[str, datetime | None]:
    for name in pattern_names:
        try:
            return name, datetime.strptime(text, PATTERNS[name])
        except ValueError:
            continue
    return "unparsed", None


@pytest.mark.parametrize("order", list(DateOrder))
def test_parse_time_uses_first_matching_pattern(spark, order):
    parsed = apply_column_function(
        spark, partial(parse_time, date_order=order), TIMESTAMP_STRINGS, "string"
    )
    assert parsed == [
        parse_with_first_match(text, PATTERNS_BY_DATE_ORDER[order])[1]
        for text in TIMESTAMP_STRINGS
    ]


def test_time_format_returns_first_matching_pattern_name(spark):
    pattern_names = apply_column_function(
        spark, time_format, [*TIMESTAMP_STRINGS, "", None], "string"
    )
    assert pattern_names == [
        parse_with_first_match(t, list(PATTERNS))[0] for t in TIMESTAMP_STRINGS
    ] + ["unparsed", "missing"]


def test_parse_time_rejects_strings_that_plain_cast_accepts(spark):
    texts = [
        "2023-01-01",
        "2023-01-01 10:00",
        "2023-01-01T10:00:00Z",
        "2023-01-01 10:00:00.5",
        "2023-01-01  10:00:00",
        "+2023-01-01 10:00:00",
        "12023-01-01 10:00:00",
        "٢٠٢٣-01-01 10:00:00",
        "\u00a02023-01-01 10:00:00",
        "\x012023-01-01 10:00:00",
    ]
    assert apply_column_function(spark, parse_time, texts, "string") == [None] * len(
        texts
    )


def test_parse_time_allows_ascii_whitespace_padding_unless_disabled(spark):
    texts = ["\t\x0b 3/4/2023 10:00 \r\n", "\x0c2023-04-03 10:00:00\n"]
    assert (
        apply_column_function(spark, parse_time, texts, "string")
        == [datetime(2023, 4, 3, 10)] * 2
    )
    assert (
        apply_column_function(spark, partial(parse_time, padded=False), texts, "string")
        == [None] * 2
    )


def test_parse_time_preserves_timestamp_in_session_timezone_dst_gap(spark):
    parsed = apply_column_function(spark, parse_time, ["2023-03-26 02:30:00"], "string")
    assert parsed == [datetime(2023, 3, 26, 2, 30)]


def test_parse_number_follows_decimal_grammar(spark):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("5,.-+e ", repeat=n)
    ]

    def reference_parse_number(text: str) -> float | None:
        normalized = text.strip().replace(",", ".")
        return (
            float(normalized)
            if re.fullmatch(r"[+-]?(5+\.?5*|\.5+)(e[+-]?5+)?", normalized)
            else None
        )

    assert apply_column_function(spark, parse_number, texts, "string") == list(
        map(reference_parse_number, texts)
    )


def test_parse_number_returns_null_for_malformed_and_non_finite_values(spark):
    texts = [
        "NaN",
        "inf",
        "-Infinity",
        "4f",
        "4d",
        "0x10",
        "1e999",
        "-1e999",
        "1_0",
        "٣",
        None,
    ]
    texts += ["9" * 400, "9" * 200_000 + "x"]
    assert apply_column_function(spark, parse_number, texts, "string") == [None] * len(
        texts
    )
