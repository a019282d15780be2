import csv as python_csv
import io
import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from paymart.functions import numbers, periods, text
from paymart.functions.periods import Scope
from paymart.model import AGE_RULES, CORRECTED_AGE_RULES, SCOPE, UNKNOWN_AGE
from tests.comparing import collect_rows
from tests.samples import make_dataframe, to_money


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each string input to its expected output."""

    def assert_outputs(column_fn, expected):
        input_df = make_dataframe(
            spark, [(value,) for value in expected], value="string"
        )
        assert (
            dict(collect_rows(input_df.select("value", column_fn(F.col("value")))))
            == expected
        )

    return assert_outputs


def test_locale_decimal_parses_thousands_separators_exactly(check):
    valid_cases = {
        "1.234,56": "1234.56",
        " 1 234,5\t": "1234.50",
        "-0,01": "-0.01",
        "1,005": "1.01",
        "-1,005": "-1.01",
        "1234.5": "12345",
        "34.098.695.576.096,72": "34098695576096.72",
    }
    invalid_inputs = [None, "", "abc", "1,2,3", "R$ 5,00", "1 234,56", "1" * 17]
    check(
        numbers.locale_decimal,
        {raw: to_money(value) for raw, value in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_locale_decimal_accepts_custom_separators(check):
    check(
        lambda value: numbers.locale_decimal(value, group=",", point="."),
        {"1,234.5": to_money("1234.5")},
    )


def test_strict_locale_decimal_error_includes_invalid_input(check):
    def parse_strict(value):
        return numbers.locale_decimal(value, strict=True)

    check(parse_strict, {None: None, "1,5": to_money("1.5")})
    with pytest.raises(SparkRuntimeException, match="n/d"):
        check(parse_strict, {"n/d": None})


def test_parse_strict_integer_accepts_only_signed_digits(check):
    invalid_cases = dict.fromkeys(
        [" 1", "1\n", "1.0", "1e3", "", "-", "2147483648", None]
    )
    check(
        lambda value: numbers.parse_strict_integer(value, "int"),
        {"+007": 7, "-2147483648": -(2**31)} | invalid_cases,
    )


def test_exact_sum_tolerates_intermediate_overflow_and_returns_null_on_final_overflow(
    spark,
):
    max_bigint = 2**63 - 1
    rows = [
        ("a", max_bigint),
        ("a", max_bigint),
        ("a", -max_bigint),
        ("b", max_bigint),
        ("b", 1),
        ("c", None),
    ]
    df = make_dataframe(spark, rows, key="string", n="bigint")
    sums_df = df.coalesce(1).groupBy("key").agg(numbers.exact_sum(F.col("n"), "bigint"))
    assert dict(collect_rows(sums_df)) == {"a": max_bigint, "b": None, "c": None}


def test_ratios_and_additions_with_zeros_and_nulls(spark):
    df = make_dataframe(
        spark,
        [(1, 4), (None, 0), (3, None), (None, None), (2, -1)],
        a="bigint",
        b="bigint",
    )
    a, b = F.col("a"), F.col("b")
    assert collect_rows(
        df.select(
            numbers.share(a, b), numbers.per_unit(a, b), numbers.null_safe_add(a, b)
        )
    ) == [
        (0.25, 0.25, 5),
        (0.0, None, 0),
        (None, None, 3),
        (None, None, None),
        (-2.0, None, 1),
    ]


def test_age_rules_are_sensitive_to_case_and_accents(check):
    known = {
        "até 19 anos": "<20",
        "entre 30 e 39 anos": "30–39",
        "60 anos ou mais": "60+",
        "60, até 19": "<20",
    }
    unknown = dict.fromkeys(
        [None, "Até 19 anos", "ate 19 anos", "Não se aplica", "mais de 60 anos"],
        UNKNOWN_AGE,
    )
    check(
        lambda age: text.classify_by_regex(age, AGE_RULES, UNKNOWN_AGE), known | unknown
    )
    check(
        lambda age: text.classify_by_regex(age, CORRECTED_AGE_RULES, UNKNOWN_AGE),
        known | {"mais de 60 anos": "60+"},
    )


def test_classify_by_regex_supports_regex_syntax_and_empty_rules(check):
    check(
        lambda age: text.classify_by_regex(age, [(r"^[7-9]\d", "old")], "other"),
        {"85": "old", "185": "other"},
    )
    check(lambda age: text.classify_by_regex(age, [], "other"), {"85": "other"})


def test_plain_letters_strips_accents_and_normalizes_whitespace(check):
    check(
        text.plain_letters,
        dict.fromkeys(["QR DINÂMICO", "QR DINÂMICO\t", "QR  DINAMICO"], "QR DINAMICO"),
    )


_MONTHS = st.builds("{}{:02}".format, st.integers(1000, 9999), st.integers(1, 12))


@given(
    _MONTHS,
    _MONTHS,
    st.integers(1, 10),
    st.integers(-2, 2),
    st.integers(-(2**31), 2**31 - 1),
)
def test_integer_ranges_match_lexicographic_order(
    month_a, month_b, digits, offset, arbitrary_int
):
    scope = Scope(*sorted([month_a, month_b]))
    boundary_values = [
        int(bound.ljust(digits, "0")[:digits]) + offset for bound in (month_a, month_b)
    ]
    for number in [
        arbitrary_int,
        *[value for value in boundary_values if value < 2**31],
    ]:
        in_ranges = any(low <= number <= high for low, high in scope.integer_ranges())
        assert in_ranges == (scope.first <= str(number) <= scope.last)


@pytest.mark.parametrize("dtype", ["int", "bigint", "string"])
def test_scope_filter_uses_string_comparison_for_all_dtypes(spark, dtype):
    values = [202212, 202301, 202313, 2024, 20240315, 202412, 2024120, 202501, None]
    df = make_dataframe(spark, [(value,) for value in values], anomes="int").select(
        F.col("anomes").cast(dtype)
    )
    assert [
        int(period) for (period,) in collect_rows(SCOPE.filter(df, "anomes"))
    ] == values[1:6]


@pytest.mark.parametrize(
    "bounds", [("202313", "202401"), ("2023", "202401"), ("202402", "202401")]
)
def test_scope_rejects_invalid_or_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        Scope(*bounds)


def test_period_functions_do_not_mask_invalid_months(check):
    check(
        periods.quarter_of,
        {"202303": 1, "202304": 2, "202313": 5, "202400": 0, "20237": 3, "2024": None},
    )
    check(
        periods.is_calendar_month,
        {"202312": True, "202313": False, "202312\n": False, "20231": False},
    )
    check(
        lambda period: periods.period_of(periods.month_number(period) + 1),
        {"202312": "202401", "202308": "202309"},
    )
