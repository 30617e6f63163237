"""Tests for column expressions against manually computed expected values."""

from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakegrade.functions import chance, dates, exact, flags, parsing, text
from lakegrade.operators.frames import create_literal_df
from tests.support import utc, values

CASES = {
    text.clean_text: {
        " a ": "a",
        " \ta b\xa0\n": "a b",
        " None ": None,
        "nan": None,
        "NONE": "NONE",
        "  ": "",
    },
    text.clean_code: {" paid ": "PAID", "none": "NONE", "straße": "STRASSE"},
    text.clean_email: {" Éva@X.example": "éva@x.example", "NaN": "nan"},
    parsing.parse_date: {
        " 2024-02-29  ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
        **dict.fromkeys(
            ["2023-02-29", "2023-07", "2023-7-1", "20230701", "0000-01-01"]
        ),
        **dict.fromkeys(["2023-07-01\n", "2023-07-01 x"]),
    },
    parsing.parse_timestamp: {
        "2023-03-12 02:30:00": utc(2023, 3, 12, 2, 30),
        " 2024-01-02 03:04:05.5 ": utc(2024, 1, 2, 3, 4, 5, 500_000),
        **dict.fromkeys(
            [
                "2024-01-02",
                "2024-01-02T03:04:05",
                "2024-01-02 03:04:60",
                "2024-01-02 03:04:05.1234567",
            ]
        ),
    },
    parsing.parse_number: {
        "1.005": 1.005,
        " -.5e1 ": -5.0,
        "+7.": 7.0,
        **dict.fromkeys(["12,5", "inf", "nan", "1e999", "1d", "0x1p3", "-", ".", ""]),
    },
    parsing.parse_cents: {
        "2.675": 2.68,
        "1.005": 1.0,
        "1.00500000000000000001": 1.01,
        "1.00500000000000000000001": 1.01,
        "-101.4" + "9" * 50 + "e-2": -1.01,
        "0.99999999": 1.0,
        "-1.2350E+01": -12.35,
        "1e300": 1e300,
        "1e-99999999999": 0.0,
        "tbd": None,
    },
    parsing.parse_count: {
        "2.7": 2,
        "-1.5": -1,
        " 1e2": 100,
        "1.99999999999999999999": 1,
        "-99." + "9" * 50: -99,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "1e30", "0.99999999999999999", "two", None], 0
        ),
    },
    flags.is_email: {
        "a@b.c": True,
        "@.": True,
        "a.b@c": False,
        "a@b.c@d": False,
        "ab.c": False,
        None: False,
    },
    text.words: {"L'été, 4x_Y": ["l", "été", "x", "y"], None: []},
}


def evaluate(spark, expression, rows, schema):
    df = create_literal_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        f"row_id int, {schema}",
    )
    return values(df.withColumn("result", expression), "result")


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_conversions(spark, function):
    cases = {None: None} | CASES[function]
    results = evaluate(
        spark, function(col("cell")), [(cell,) for cell in cases], "cell string"
    )
    assert dict(zip(cases, results)) == cases


def test_parse_date_with_custom_format(spark):
    parsed = parsing.parse_date(col("cell"), "dd/MM/yyyy")
    assert evaluate(spark, parsed, [("01/02/2022",), ("x",)], "cell string") == [
        date(2022, 2, 1),
        None,
    ]


def test_date_arithmetic(spark):
    date_rows = [(date(2020, 2, 29),), (date(9999, 1, 1),), (None,)]
    today = date(2024, 2, 1)
    assert evaluate(spark, dates.add_years(col("day")), date_rows, "day date") == [
        date(2021, 2, 28),
        None,
        None,
    ]
    capped_dates = evaluate(
        spark, dates.add_days_capped(col("day"), 30, today), date_rows, "day date"
    )
    assert capped_dates == [date(2020, 3, 30), today, None]


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    timestamps = [
        (utc(2023, 3, 12, 2, 30),),
        (utc(1969, 12, 31, 23, 59, 59, 250),),
        (None,),
    ]
    formatted = evaluate(
        spark, dates.utc_text(col("time")), timestamps, "time timestamp"
    )
    assert formatted == [
        "2023-03-12 02:30:00.000000",
        "1969-12-31 23:59:59.000250",
        None,
    ]
    truncated = evaluate(
        spark, dates.floor_time(col("time"), dates.HOUR), timestamps, "time timestamp"
    )
    assert truncated == [utc(2023, 3, 12, 2), utc(1969, 12, 31, 23), None]


@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), max_size=50))
def test_percentages_are_rounded_once(spark, pairs):
    pairs = [(1, 16), (3, 16), *[(part % (whole + 1), whole) for part, whole in pairs]]
    percentage = exact.percentage(col("part"), col("whole"), 1, exact.HALF_EVEN)
    expected = [float(round(Fraction(100 * part, whole), 1)) for part, whole in pairs]
    assert evaluate(spark, percentage, pairs, "part bigint, whole bigint") == expected


@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**9), 10**9, places=3),
            st.decimals("0.001", 50_000, places=4),
        ),
        max_size=50,
    )
)
def test_money_is_multiplied_as_decimals(spark, pairs):
    pairs = [
        (Decimal("0.5"), Decimal("1.17")),
        (Decimal("1.5"), Decimal("1.17")),
        *pairs,
    ]
    product = exact.money_product(col("amount"), col("rate"))
    actual = evaluate(
        spark,
        product,
        [map(float, pair) for pair in pairs],
        "amount double, rate double",
    )
    assert actual == [
        float((amount * rate).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for amount, rate in pairs
    ]


@given(st.lists(st.tuples(st.floats(-1e18, 1e18), st.floats(1e-15, 1e6)), min_size=40))
def test_money_product_preserves_rate_precision(spark, pairs):
    pairs = [(50_000_000_000.0, 1 / 17_000), *pairs]
    actual = evaluate(
        spark,
        exact.money_product(col("amount"), col("rate")),
        pairs,
        "amount double, rate double",
    )
    expected = [
        float(round(Fraction(repr(amount)) * Fraction(repr(rate)), 2))
        for amount, rate in pairs
    ]
    assert actual[0] == 2941176.47
    assert actual == pytest.approx(expected, rel=1e-15, abs=0)


@pytest.mark.parametrize(
    "amounts",
    [
        ["0.1"] * 10,
        ["0.01", "0.02"],
        ["-0.01", "-0.02"],
        ["1e15", "0.01", "-1e15"],
        ["1e22", "0.01", "100", "-1e22"],
    ],
)
def test_money_is_summed_as_decimals(spark, amounts):
    df = create_literal_df(
        spark, [(float(amount),) for amount in amounts] + [(None,)], "amount double"
    )
    total = sum(map(Decimal, amounts))
    mean = (total / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    actual = df.agg(exact.money_sum(df.amount), exact.money_mean(df.amount)).first()
    assert tuple(actual) == (float(total), float(mean))


def test_money_aggregates_include_amounts_outside_decimal_range(spark):
    df = create_literal_df(spark, [(1e300,), (1.0,)], "amount double")
    assert tuple(
        df.agg(exact.money_sum(df.amount), exact.money_mean(df.amount)).first()
    ) == (1e300, 5e299)


def test_bernoulli_rejects_invalid_probability(spark):
    with pytest.raises(ValueError):
        chance.bernoulli(col("id"), 3, 1, "any")
