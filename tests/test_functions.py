"""Unit tests for column functions. The malformed input strings are synthetic."""

import unicodedata
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from salesflow.functions import dates, numbers, text
from salesflow.schemas import MONEY
from salesflow.session import settings
from tests.support import make_df, collect_rows


def assert_maps(spark, column_fn, cases, sql_type="string"):
    input_df = make_df(spark, f"position int, value {sql_type}", enumerate(cases))
    results = collect_rows(input_df.select("position", column_fn(F.col("value"))))
    assert dict(zip(cases, [result for _, result in results])) == cases


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parse_timestamp(spark, any_zone):
    valid = {
        "2024-02-29 23:59:59": "2024-02-29 23:59:59",
        "2025-1-6 9:5:3": "2025-01-06 09:05:03",
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
    }
    out_of_range = [
        "2025-02-29 00:00:00",
        "2025-13-01 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
    ]
    invalid_formats = [
        "2025-01-01",
        "2025-01-01T10:00:00",
        "2025-01-01 10:00:00.5",
        "2025-01-01 10:00:00\n",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.parse_timestamp,
        valid | dict.fromkeys(out_of_range + invalid_formats),
    )


def test_normalize_date(spark, any_zone):
    valid = [
        "2025-02-06",
        "2025-2-6",
        "2025-2-6 23:5:0",
        "2025/02/6",
        "2/6/2025",
        "02/06/2025",
    ]
    invalid = [
        "2025-02-30",
        "13/01/2025",
        "2025-02-06 25:00:00",
        "2025/02/06 10:00:00",
        "06.02.2025",
        "2025",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.normalize_date,
        dict.fromkeys(valid, "2025-02-06") | dict.fromkeys(invalid),
    )


def test_to_utc_uses_offset_before_dst_transition(spark, any_zone):
    cases = {
        "2024-07-01 12:00:00": "2024-07-01 16:00:00",
        "2024-11-03 01:30:00": "2024-11-03 05:30:00",
        "2024-03-10 02:30:00": "2024-03-10 07:30:00",
        None: None,
    }
    assert_maps(
        spark, lambda col: dates.to_utc(col, "America/New_York"), cases, "timestamp_ntz"
    )


@pytest.mark.parametrize("zone", ["Mars/Olympus", "", "America"])
def test_to_utc_rejects_unknown_timezones(spark, zone):
    with pytest.raises(ValueError, match="unknown time zone"):
        dates.to_utc(F.col("value"), zone)


def test_strip_timezone_keeps_local_time_and_to_utc_ntz_converts(spark):
    timestamp = F.lit(datetime(2025, 1, 1, 2, 0, 0, 1, UTC))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        results = collect_rows(
            spark.range(1).select(
                dates.strip_timezone(timestamp), dates.to_utc_ntz(timestamp)
            )
        )
    assert results == [("2024-12-31 21:00:00.000001", "2025-01-01 02:00:00.000001")]


def test_start_of_hour(spark, any_zone):
    assert_maps(
        spark,
        dates.start_of_hour,
        {"2025-03-09 02:59:59.999999": "2025-03-09 02:00:00"},
        "timestamp_ntz",
    )


def test_date_series_is_empty_for_reversed_range(spark):
    date_ranges = [
        ("2024-02-28", "2024-03-01"),
        ("2025-01-01", "2025-01-01"),
        ("2025-06-02", "2025-06-01"),
    ]
    dates_df = make_df(spark, "first date, last date", date_ranges).select(
        dates.date_series(F.col("first"), F.col("last"))
    )
    formatted_df = dates_df.select(dates.format_date(F.col("col"), "_"))
    assert collect_rows(formatted_df) == [
        ("2024_02_28",),
        ("2024_02_29",),
        ("2024_03_01",),
        ("2025_01_01",),
    ]


def test_clean_text(spark):
    cases = {
        "It's 5/5, très bien!": "Its 55, très bien",
        "❤️": "",
        " a_b\t好.\n": " a_b\t好.\n",
        None: "none",
    }
    assert_maps(
        spark, lambda col: text.default_text(text.clean_text(col), "none"), cases
    )


def test_clean_text_matches_python_on_unicode_3_2_characters(spark):
    characters = [
        character
        for character in map(chr, range(1, 0x20000))
        if unicodedata.ucd_3_2_0.category(character) not in ("Cn", "Cs")
    ]
    expected = [
        character
        for character in characters
        if character.isalnum() or character.isspace() or character in "_,."
    ]
    assert_maps(spark, text.clean_text, {"".join(characters): "".join(expected)})


def test_null_if_missing_requires_exact_token_match(spark):
    cases = {
        "": None,
        "N/A": None,
        "NULL": None,
        "None": None,
        "null": "null",
        " N/A": " N/A",
    }
    assert_maps(spark, text.null_if_missing, cases)


def test_status_and_label_normalization(spark):
    assert_maps(
        spark,
        text.standardize_status,
        {" en préparation": " EN PRÉPARATION", "": "", None: None},
    )
    assert_maps(
        spark, text.fold_label, {" Home DÉCOR ": "home décor", "  ": None, None: None}
    )


def test_parse_id(spark):
    cases = {"007": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "-1", "+1", " 1", "1.0", "٣", ""]
    )
    assert_maps(spark, numbers.parse_id, cases)


def test_out_of_range_numbers_become_null(spark):
    cases = {"1": 1.0, "4.5": 4.5, "5.00": 5.0} | dict.fromkeys(
        ["0", "5.01", "-3", "NaN", "1e0", " 3", "five", None]
    )
    assert_maps(
        spark,
        lambda col: numbers.null_outside_range(numbers.parse_number(col), 1, 5),
        cases,
    )


def test_money_arithmetic_preserves_precision(spark):
    line_items = [
        (1, 3, "0.10"),
        (2, None, "1.00"),
        (2, 1, None),
        (3, 2**63 - 1, "9999999999999999.99"),
    ]
    total_expr = numbers.money_sum(
        numbers.line_total(F.col("quantity"), F.col("price"))
    )
    totals_df = (
        make_df(spark, f"id int, quantity bigint, price {MONEY}", line_items)
        .groupBy("id")
        .agg(total_expr)
    )
    whole_units, cents = divmod((2**63 - 1) * (10**18 - 1), 100)
    assert collect_rows(totals_df) == [
        (1, "0.30"),
        (2, "0.00"),
        (3, f"{whole_units}.{cents:02d}"),
    ]
