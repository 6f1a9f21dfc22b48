"""Tests comparing column expressions with plain Python. All malformed inputs are synthetic."""

import random
import re
import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, settings
from tillbook.functions.csv_fields import split_fields, unquote
from tillbook.functions.dates import DATE_FORMATS, detect_date_format, parse_date
from tillbook.functions.money import (
    USD,
    parse_amount,
    round_cents,
    rounded_mean,
    rounded_ratio,
    multiply_usd,
    to_usd,
)
from tillbook.functions.segments import spend_segment
from tillbook.functions.text import WHITE_SPACE, clean_code, clean_text, normalize_name
from tillbook.rules import Rules


def evaluate(spark, expression, values, dtype="string"):
    """Evaluate the expression on a column `x` containing the values and collect the results."""
    rows = (
        create_df(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


def assert_maps(spark, expression, expected, dtype="string"):
    assert dict(zip(expected, evaluate(spark, expression, expected, dtype))) == expected


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_clean_text_trims_only_whitespace(spark):
    # The UTF-8 encodings of "à" and "Å" share their final bytes with two whitespace characters.
    edges = [
        *WHITE_SPACE,
        "",
        "a",
        "!",
        "~",
        "\0",
        "\x7f",
        "à",
        "Å",
        "\N{ZERO WIDTH SPACE}",
        "🛒",
    ]
    texts = [
        left + middle + right
        for left in edges
        for middle in ("", "a b")
        for right in edges
    ]
    assert evaluate(spark, clean_text("x"), texts) == [
        text.strip() or None for text in texts
    ]


def test_codes_and_names_use_unicode_case_mapping(spark):
    assert_maps(
        spark,
        clean_code("x"),
        {" uk\t": "UK", "straße": "STRASSE", " ": None, None: None},
    )
    assert_maps(
        spark, normalize_name("x"), {"ÉVA \t\xa0Tesk": "éva tesk", "ΟΔΟΣ": "οδος"}
    )


def read_date(text):
    for fmt in DATE_FORMATS:
        pattern = fmt.replace("d", "(?P<day>[0-9][0-9]?)").replace(
            "M", "(?P<month>[0-9][0-9]?)"
        )
        if match := re.fullmatch(pattern.replace("yyyy", "(?P<year>[0-9]{4})"), text):
            try:
                return (
                    str(
                        date(**{name: int(n) for name, n in match.groupdict().items()})
                    ),
                    fmt,
                )
            except ValueError:
                continue
    return None, None


def test_date_parsing_uses_first_format_yielding_valid_date(spark):
    parts = [
        "",
        "0",
        "1",
        "02",
        "4",
        "10",
        "13",
        "29",
        "31",
        "001",
        "0000",
        "0001",
        "1582",
        "1900",
    ]
    parts += ["2024", "9999", "12345", "٣", "+1"]
    templates = ("{}-{}-{}", "{}/{}/{}", "{}-{}/{}")
    texts = [
        template.format(*fields)
        for fields in product(parts, repeat=3)
        for template in templates
    ]
    texts += [
        "2025-01-05 10:00",
        "2025-01-05T00",
        "2025-01-05\n",
        "2025-01",
        "2025",
        "5.1.2025",
    ]
    parse_expr = F.struct(parse_date("x").cast("string"), detect_date_format("x"))
    assert [tuple(row) for row in evaluate(spark, parse_expr, texts)] == list(
        map(read_date, texts)
    )


def test_slash_dates_parse_day_first_with_month_first_fallback(spark):
    expected = {
        "03/04/2025": date(2025, 4, 3),
        "04/23/2025": date(2025, 4, 23),
        "04-23-2025": None,
    }
    assert_maps(spark, parse_date("x"), expected)


def test_parse_date_supports_custom_formats(spark):
    expected = {
        "03/04/2025": date(2025, 3, 4),
        "3.4.2025": date(2025, 4, 3),
        "3x4x2025": None,
    }
    assert_maps(spark, parse_date("x", ["M/d/yyyy", "d.M.yyyy"]), expected)
    with pytest.raises(ValueError, match="yyyyMMdd"):
        parse_date("x", ["yyyyMMdd"])


def read_amount(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    with localcontext() as context:
        context.prec = 1000
        amount = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**14 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_accepts_only_plain_or_scientific_notation(spark, ansi):
    texts = generate_all_strings("05.e-+", 5) + [
        "NaN",
        "inf",
        "7d",
        "1f",
        "0x1p3",
        "$5",
        "1,0",
        "1 0",
        "１",
    ]
    texts += [
        "99999999999999.99994",
        "99999999999999.99995",
        "-0.00005",
        "0" * 60 + "1",
        "\x011",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_amount("x"), texts) == list(
            map(read_amount, texts)
        )


def test_extreme_exponents_do_not_raise_or_hang(spark):
    expected = {
        "1e2147483647": None,
        "1e-999999999": 0,
        "0e99999999999": 0,
        "9" * 20_000: None,
    }
    assert_maps(spark, parse_amount("x"), expected)


def test_currency_conversion_is_exact(spark):
    expected = {
        "USD": Decimal("0.0003"),
        "EUR": Decimal("0.00033"),
        "GBP": Decimal("0.00039"),
    }
    amount = F.lit(Decimal("0.0003"))
    assert_maps(spark, to_usd(amount, "x"), {**expected, "JPY": None, None: None})
    assert_maps(
        spark, to_usd(amount, "x", {"JPY": 0.006789}), {"JPY": Decimal("0.0000020367")}
    )


def test_half_cents_round_to_even(spark):
    cases = {
        "0.125": "0.12",
        "0.135": "0.14",
        "-0.125": "-0.12",
        "0.1250000001": "0.13",
    }
    assert_maps(
        spark,
        round_cents("x"),
        {raw: Decimal(rounded) for raw, rounded in cases.items()},
        USD,
    )


def test_rounded_ratio_matches_exact_fractions_near_ties(spark):
    rng = random.Random(1)
    cases = []
    for divisor in (
        1,
        2,
        3,
        7,
        -8,
        10**6,
        10**12,
        -(10**12),
        Decimal("0.04"),
        Decimal("123.45"),
    ):
        for epsilon in (0, Decimal("1e-10"), Decimal("-1e-10")):
            ties = (
                Decimal(rng.randrange(-999, 999) * 10 + 5) / 1000 for _ in range(20)
            )
            cases += [(tie * divisor + epsilon, Decimal(divisor)) for tie in ties]
    df = create_df(spark, f"a {USD}, b decimal(20,2)", cases)
    actual = [row[0] for row in df.select(rounded_ratio("a", "b")).collect()]
    assert actual == [round(Fraction(a) / Fraction(b), 2) for a, b in cases]
    assert_maps(spark, rounded_ratio(F.lit(1), "x"), {0: None}, "long")


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        (["0.125"], "0.12"),
        (["0.135", None], "0.14"),
        (["0.01", "0.04"], "0.02"),
        ([None], None),
    ],
)
def test_mean_rounds_half_even_for_any_row_count(spark, values, mean):
    assert evaluate(spark, rounded_mean("x").cast("string"), values, USD) == [mean]


def test_multiply_usd_preserves_decimal_scale(spark):
    values = [Decimal("1234.0000000001"), Decimal("-0.9999999999"), Decimal(0)]
    count = 3_000_000_007
    assert evaluate(spark, multiply_usd("x", F.lit(count)), values, USD) == [
        v * count for v in values
    ]


def test_spend_segment_upper_bounds_are_inclusive(spark):
    expected = {
        "-0.01": None,
        "-0.009": "$0 (no revenue)",
        "0": "$0 (no revenue)",
        "0.001": "$0.01–50",
        "50": "$0.01–50",
        "50.001": "$50.01–200",
        "200": "$50.01–200",
        "200.001": "$200+",
    }
    assert_maps(spark, spend_segment("x"), expected, USD)


def read_fields(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = fields + [""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else [field or None for field in fields]


def test_csv_fields_follow_strict_quoting(spark):
    lines = generate_all_strings('a,"\\', 7) + [
        '"' + 'x""' * 50_000 + '",b',
        '"a",' * 20_000,
    ]
    actual = evaluate(spark, F.transform(split_fields("x"), unquote), lines)
    assert actual == list(map(read_fields, lines))


@pytest.mark.parametrize("rates", [{}, {"eur": 1.1}, {"EUR": 0}, {"VND": "0.0000394"}])
def test_rules_reject_invalid_exchange_rates(rates):
    with pytest.raises(ValueError):
        Rules(rates=rates)
