"""Tests for column functions. All input strings are synthetic, and many are intentionally malformed."""

import sys
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import hypothesis
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolens.functions import measures, parsing, text, times
from promolens.session import summary_frame
from tests.support import at, collect_rows


def evaluate(spark, column_fn, inputs) -> dict:
    df = summary_frame(
        spark, [(value,) for value in inputs], "value string"
    ).repartition(1)
    return dict(collect_rows(df.select("value", column_fn(F.col("value")))))


def test_trim_strips_exactly_the_unicode_space_separators(spark):
    spaces = "".join(
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    )
    expected = {
        f"{spaces}a b{spaces}": "a b",
        "  plain ": "plain",
        spaces: "",
        " \ta\n ": "\ta\n",
        "\u200bñ\u00a0": "\u200bñ",
        None: None,
    }
    assert evaluate(spark, text.trim_text, expected) == expected


def test_text_normalization_and_defaults(spark):
    conformed = {" LOW ": "low", "lów": "unknown", "": "unknown", None: "unknown"}
    assert (
        evaluate(
            spark,
            lambda value: text.conform_domain(text.lower_text(value), ["low"]),
            conformed,
        )
        == conformed
    )
    ids = {" c1\u00a0": "c1", "C1": "C1", "  ": None}
    assert evaluate(spark, text.identifier, ids) == ids
    assert evaluate(spark, text.lower_text, ["BUZÓN"]) == {"BUZÓN": "buzón"}


def test_safe_timestamp_parses_supported_formats(spark):
    expected = {
        "2024-03-05 14:07:09": at("2024-03-05 14:07:09"),
        "\t2024/3/5T4:7:9\r\n": at("2024-03-05 04:07:09"),
        "2024-03-05 14:07": at("2024-03-05 14:07"),
        "2024-03-05T14:07Z": at("2024-03-05 14:07"),
        "2024-03-05 14:07:09-03:00": at("2024-03-05 14:07:09"),
        "2024-03-05 23:59:59.99999999999+02:00": at("2024-03-05 23:59:59.999999"),
        "2024-02-29 ": at("2024-02-29"),
        "0001-01-01": at("0001-01-01"),
        "2023-09-03 00:30:00": at("2023-09-03 00:30"),
    }
    as_text = evaluate(
        spark, lambda value: parsing.safe_timestamp(value).cast("string"), expected
    )
    assert {value: at(result) for value, result in as_text.items()} == expected


def test_safe_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        *(
            "",
            "n/a",
            "2024",
            "2024-03",
            "05/03/2024",
            "2024-03/05",
            "12024-03-05",
            "epoch",
            "now",
            "14:07:09",
        ),
        *(
            "2023-02-29",
            "0000-01-01",
            "2024-03-05 24:00:00",
            "2024-03-05 10:60",
            "2024-03-05 10:00:60",
        ),
        *(
            "2024-03-05 junk",
            "2024-03-05Z",
            "2024-03-05 14",
            "2024-03-05 14:07.5",
            "\u00a02024-03-05",
            "２０２４-03-05",
        ),
    ]
    assert evaluate(spark, parsing.safe_timestamp, invalid_inputs) == dict.fromkeys(
        invalid_inputs
    )


def test_safe_date_drops_time_component(spark):
    expected = {"2024/03/05 23:59:59-08:00": date(2024, 3, 5), "2024-03-05 24:00": None}
    assert evaluate(spark, parsing.safe_date, expected) == expected


def test_safe_decimal_parses_or_returns_null(spark):
    valid_cases = {
        "10.005": "10.01",
        "-10.005": "-10.01",
        "0.004": "0",
        " +9.6140e+04\t": "96140",
        ".5": "0.5",
        "7.": "7",
        "9999999999999999.99": "9999999999999999.99",
        "0e50": "0",
        "1e-99999999999": "0",
        "0" * 5000 + "1": "1",
    }
    invalid_inputs = [
        "",
        ".",
        "e5",
        "$99",
        "99,5",
        "NaN",
        "1_0",
        "0x3",
        "٣",
        "9999999999999999.995",
        "1e2147483647",
        "1d",
    ]
    expected = {
        value: Decimal(result) for value, result in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parsing.safe_decimal, expected) == expected


def test_safe_integer_avoids_double_rounding(spark):
    expected = {
        "3.0": 3,
        "03": 3,
        "2.5": 3,
        "3e0": 3,
        "2.499": 2,
        "-2.5": -3,
        "-2147483648": -(2**31),
    }
    expected |= dict.fromkeys(["3x", "2147483647.5", "99999999999"])
    assert evaluate(spark, parsing.safe_integer, expected) == expected


@hypothesis.settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=[*hypothesis.HealthCheck],
)
@hypothesis.given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,18}(\.[0-9]{0,6})?(e-?[0-9])?", fullmatch=True),
        min_size=40,
    )
)
def test_safe_decimal_matches_python_decimal(spark, inputs):
    with localcontext(prec=60):
        rounded = {
            value: Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for value in inputs
        }
    expected = {
        value: number if abs(number) < 10**16 else None
        for value, number in rounded.items()
    }
    assert evaluate(spark, parsing.safe_decimal, inputs) == expected


def test_percentages_round_half_up(spark):
    pairs = [(part, whole) for whole in (8, 160, 800, 20000) for part in range(250)]
    df = summary_frame(spark, [*pairs, (1, 0)], "part long, whole long")
    results = collect_rows(df.selectExpr(measures.percent_sql("part", "whole")))
    expected = [
        (int(Fraction(10000 * part, whole) + Fraction(1, 2)) / 100,)
        for part, whole in pairs
    ]
    assert results == [*expected, (None,)]


def test_time_arithmetic_ignores_dst_transitions(spark):
    before_gap = times.local_timestamp_literal(at("2023-09-02 23:30"))
    in_gap = times.local_timestamp_literal(at("2023-09-03 00:30:00.25"))
    result_df = spark.range(1).select(
        times.seconds_between(before_gap, in_gap),
        times.truncate_to_hour(in_gap),
        times.truncate_to_month(in_gap),
        times.time_bucket(in_gap, 1800) - times.time_bucket(before_gap, 1800),
        times.year_diff(F.lit(date(2022, 12, 31)), before_gap),
    )
    assert collect_rows(result_df) == [
        (Decimal("3600.25"), at("2023-09-03 00:00"), date(2023, 9, 1), 2, 1)
    ]
