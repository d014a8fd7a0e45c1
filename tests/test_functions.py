import math
import random
import re
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tallyard.functions import display
from tallyard.functions.dates import days_between, parse_day
from tallyard.functions.display import (
    format_millions,
    truncate_text,
    format_dollars,
    format_with_separators,
)
from tallyard.functions.distributions import student_t_two_sided
from tallyard.functions.numbers import percentage
from tallyard.operators.frames import create_small_df
from tests.plan_checks import get_physical_plan
from tests.tables import INVALID_DATES


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in create_small_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    # Synthetic malformed date strings.
    invalid = [
        *INVALID_DATES,
        None,
        "2025",
        "2025-02-29",
        "0000-01-01",
        "2025-01-05\n",
        "+2025-01-05",
        "２025-01-05",
    ]
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    parsed = evaluate(
        spark, parse_day("text"), [(text,) for text in valid + invalid], "text string"
    )
    assert parsed == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


def test_parse_day_rejects_malformed_dates_without_regex(spark):
    def parse_strict(text):
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )

    # Synthetic malformed input: a date with up to three characters replaced, doubled or deleted.
    replacements = ["", "0", "1", "11", "-", "+", " ", "T", "\x7f", "é"]
    edits = [
        dict(zip(idxs, chars))
        for idxs in combinations(range(10), 3)
        for chars in product(replacements, repeat=3)
    ]
    texts = sorted(
        {
            "".join(edit.get(*indexed_char) for indexed_char in enumerate("0020-01-10"))
            for edit in edits
        }
    )
    parsed = evaluate(
        spark, parse_day("text"), [(text,) for text in texts], "text string"
    )
    assert parsed == [*map(parse_strict, texts)]
    assert (
        "RLIKE" not in get_physical_plan(spark.range(1).select(parse_day("id"))).upper()
    )


def test_parse_day_accepts_custom_format(spark):
    rows = [("03/14/2025",), ("02/30/2025",), ("2025-03-14",)]
    assert evaluate(spark, parse_day("text", "MM/dd/yyyy"), rows, "text string") == [
        date(2025, 3, 14),
        None,
        None,
    ]


def test_days_between_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    rows = [
        ("2011-12-29", "2011-12-30"),
        ("2025-04-07", "2025-04-05"),
        ("2025-01-01", "pending"),
    ]
    assert evaluate(spark, days_between("a", "b"), rows, "a string, b string") == [
        1,
        -2,
        None,
    ]


def test_percentage_rounds_exact_quotient(spark):
    rng = random.Random(0)
    cases = [
        ("123499.96", "10000000"),
        ("1", "800"),
        ("-1", "800"),
        ("1", "-800"),
        ("9" * 21, "0.01"),
        ("0", "3"),
    ]
    cases += [
        (rng.randint(-(10**9), 10**9) / 100, rng.randint(1, 10**6) / 100)
        for _ in range(300)
    ]
    rows = [(Decimal(str(part)), Decimal(str(total))) for part, total in cases]
    with localcontext() as context:
        context.prec = 60
        expected = [
            (100 * part / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for part, total in rows
        ]
    undefined = [(Decimal(1), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    actual = evaluate(
        spark,
        percentage(F.col("a"), F.col("b")),
        rows + undefined,
        "a decimal(28,2), b decimal(28,2)",
    )
    assert actual == [*expected, None, None, None]
    assert actual[:3] == [Decimal("1.23"), Decimal("0.13"), Decimal("-0.13")]


@pytest.mark.parametrize(
    "amount, dollars, in_millions",
    [
        ("1234.50", "$1,234", "$0.0M"),
        ("1235.50", "$1,236", "$0.0M"),
        ("-56.40", "$-56", "$0.0M"),
        ("-0.40", "$0", "$0.0M"),
        ("1250000.00", "$1,250,000", "$1.2M"),
        ("1250000.01", "$1,250,000", "$1.3M"),
        ("-1234350000.00", "$-1,234,350,000", "$-1234.4M"),
        (
            "12345678901234567890.50",
            "$12,345,678,901,234,567,890",
            "$12345678901234.6M",
        ),
        (None, None, None),
    ],
)
def test_formats_amounts_as_dollars_and_millions(spark, amount, dollars, in_millions):
    formatted = F.array(format_dollars(F.col("a")), format_millions(F.col("a")))
    assert evaluate(
        spark, formatted, [(amount and Decimal(amount),)], "a decimal(28,2)"
    ) == [[dollars, in_millions]]


def test_formats_counts_and_truncates_text(spark):
    assert evaluate(
        spark, format_with_separators(F.col("n")), [(2**63 - 1,)], "n bigint"
    ) == ["9,223,372,036,854,775,807"]
    assert evaluate(
        spark, truncate_text(F.col("s"), 3), [(" \U0001f347éé",)], "s string"
    ) == [" \U0001f347é"]


def test_student_t_p_values_match_closed_forms(spark):
    rows = [
        (1.0, 1.0),
        (-2.0, 2.0),
        (1.96, 1e11),
        (0.0, 5.0),
        (400.0, 1e9),
        (None, 5.0),
        (1.0, None),
    ]
    expected = [0.5, 1 - 2 / math.sqrt(6), math.erfc(1.96 / math.sqrt(2)), 1.0, 0.0]
    p_values = evaluate(
        spark, student_t_two_sided(F.col("t"), F.col("df")), rows, "t double, df double"
    )
    assert p_values[:5] == pytest.approx(expected, abs=1e-6)
    assert p_values[5:] == [None, None]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            display.percent,
            {"1234.125": "1234.12%", "0.135": "0.14%", "-0.004": "0.00%"},
        ),
        (
            display.thousands,
            {"1234500": "$1234k", "1235500": "$1236k", "-1500": "$-2k", "-499": "$0k"},
        ),
        (
            display.signed_units,
            {"1234": "+1,234 units", "-56": "-56 units", "0": "+0 units"},
        ),
        (
            display.dollars_and_cents,
            {"1234.5": "$1,234.50", "-5.6": "$-5.60", "-0.001": "$0.00"},
        ),
        (display.unit_price, {"0.25": "$0.2500", "1234.00005": "$1234.0000"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_formatters_round_half_even_and_avoid_negative_zero(spark, function, cases):
    for data_type in ("decimal(20,5)", "double"):
        formatted = (
            function(F.lit(number).cast(data_type)) for number in (*cases, None)
        )
        assert spark.range(1).select(*formatted).first() == (*cases.values(), None)
