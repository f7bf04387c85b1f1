"""Tests for the column functions that parse, clean and format values. The corrupted strings are synthetic."""

import random
import re
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc

from basketflow.functions import text
from basketflow.functions.dates import read_date
from basketflow.functions.free_dates import with_free_form_date
from basketflow.functions.numbers import (
    fraction_sort_keys,
    read_number,
    rounded_ratio,
    multiply_exact,
)
from tests.support import collect_rows


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column expression maps each input in a dict to its expected value."""

    def check_cases(expression, cases, data_type="string"):
        input_df = frame(f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(
                collect_rows(
                    input_df.select("value", expression(col("value")).alias("result"))
                )
            )
            == cases
        )

    return check_cases


def test_number_parsing_is_locale_independent(check):
    valid = {
        " 12.5\t": "12.5",
        "1e3": "1000",
        "125E-2": "1.25",
        "-0.00005": "-0.0001",
        "+.5": "0.5",
        "7.": "7",
    }
    rounds_to_zero = {
        "1e-999999999": "0",
        "0e999999999": "0",
        "0." + "0" * 60 + "1": "0",
    }
    invalid = ["12,50", "R$ 5", "3d", "NaN", "inf", "", ".", "1e", "١٢", "\xa01", None]
    invalid += ["1e14", "9e30", "1e999999999"]
    check(
        read_number,
        {key: Decimal(value) for key, value in (valid | rounds_to_zero).items()}
        | dict.fromkeys(invalid),
    )


def test_number_parsing_matches_decimal_reference(check):
    def parse_decimal(raw):
        if (
            not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", raw)
            or abs(float(raw)) > 1e15
        ):
            return None
        value = Decimal(raw if float(raw) else 0).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=60)
        )
        return value if abs(value) < 10**14 else None

    rng = random.Random(1)
    raw_values = {
        "".join(rng.choices("0019955..e-+ ", k=rng.randint(1, 12))) for _ in range(8000)
    }
    raw_values |= {
        "99999999999999.99994",
        "99999999999999.99995",
        "0" * 50 + "1",
        "1" + "0" * 45 + "e-40",
    }
    check(read_number, {value: parse_decimal(value) for value in raw_values})


def test_dates_are_parsed_month_first_with_fallbacks(check):
    valid = {
        "1/7/2021": datetime(2021, 1, 7),
        " 01/07/2021 ": datetime(2021, 1, 7),
        "25/12/2021": datetime(2021, 12, 25),
        "2/29/2024 7:05": datetime(2024, 2, 29, 7, 5),
        "2021-3-4 10:11:12": datetime(2021, 3, 4, 10, 11, 12),
        "2021-03-04T10:11:12": datetime(2021, 3, 4, 10, 11, 12),
        "2021/3/4": datetime(2021, 3, 4),
        "9/3/2023 0:30": datetime(2023, 9, 3, 0, 30),
        "10/10/1582": datetime(1582, 10, 10),
    }
    invalid = [
        "31/02/2021",
        "2/29/2023",
        "13/13/2021",
        "0/1/2021",
        "1/7/21",
        "2021-03",
        "1/7/2021 24:00",
        "1/7/2021 1:2",
        "1/7/2021 1:02:60",
        "2021/3/4T10:11:12",
        "2021-03-04T10:11",
        "2021-03-04 10:11:12Z",
        "\t1/7/2021",
        "x",
        "",
        None,
    ]
    check(read_date, valid | dict.fromkeys(invalid))


def test_free_form_parsing_requires_complete_valid_date(frame):
    cases = {
        "1/7/21": datetime(2021, 1, 7),
        "25/12/99": datetime(1999, 12, 25),
        "3 de março de 2023": datetime(2023, 3, 3),
        "Sexta-feira, 1º de MAIO de 2020 às 14h30": datetime(2020, 5, 1, 14, 30),
        "March 4th, 2021 12:05 AM": datetime(2021, 3, 4, 0, 5),
        "04-Mar-21 3:15 pm": datetime(2021, 3, 4, 15, 15),
        "20210304": datetime(2021, 3, 4),
        "2021.03.04": datetime(2021, 3, 4),
        "2021-03-04T10:11:12.5-03:00": datetime(2021, 3, 4, 10, 11, 12, 500000),
        **dict.fromkeys(
            ["31 de abril de 2023", "4/31/23", "0000-00-00", "1/2/2023 24:00"]
        ),
        **dict.fromkeys(["maio de 2023", "ontem", "", None]),
    }
    input_df = frame("written string", [(value,) for value in cases])
    assert (
        dict(
            collect_rows(
                with_free_form_date(input_df, "written", "moment", current_year=2025)
            )
        )
        == cases
    )


def test_accent_repair_keeps_lossy_fallback_and_is_idempotent(check):
    repairable = {"RaÃ§Ã£o": "Ração", "RobÃ´ CafÃ© ChÃ¡": "Robô Café Chá"}
    cases = repairable | {"SÃO": "SáO", "PÃ£o": "Pá£o", "Pão": "Pão", None: None}
    check(text.repair_accents, cases)
    check(lambda value: text.repair_accents(text.repair_accents(value)), cases)


def test_undo_latin1_decoding_fixes_mojibake(check):
    check(
        text.undo_latin1_decoding,
        {"PÃ£o": "Pão", "plain": "plain", "PÃO": None, "PÃ£o 😀": None, None: None},
    )


def test_strip_removes_unicode_whitespace_only(check):
    check(
        text.strip,
        {"\t\xa0a b\u3000\n": "a b", "\u200ba": "\u200ba", " ": "", None: None},
    )


def test_normalization_and_trigrams_operate_on_code_points(check):
    names = ["Cafe\u0301  FORTE\xa0", "😀a😀a😀", "ab", "a\nb c"]
    normalized = {
        name: " ".join(unicodedata.normalize("NFC", name).lower().split())
        for name in names
    }
    check(text.fold, normalized | {None: None})
    expected_trigrams = {
        name: list(dict.fromkeys(name[i : i + 3] for i in range(len(name) - 2)))
        for name in names
    }
    check(text.trigrams, expected_trigrams)


def test_rounded_ratios_are_exact(frame):
    rng = random.Random(2)
    cases = [
        (
            rng.randint(-(10**17), 10**17),
            rng.choice([2, 8, 200, rng.randint(1, 10**12)]),
        )
        for _ in range(500)
    ]
    ratios_df = frame("part bigint, whole bigint", cases).select(
        rounded_ratio(col("part"), col("whole"), 2)
    )
    assert [Fraction(value) for (value,) in collect_rows(ratios_df)] == [
        round(Fraction(*case), 2) for case in cases
    ]


def test_multiply_exact_preserves_decimal_scale(frame):
    amounts_df = frame(
        "amount decimal(38,7), count bigint", [(Decimal("-12.0000001"), 3)]
    )
    assert collect_rows(
        amounts_df.select(multiply_exact(col("amount"), col("count")))
    ) == [(Decimal("-36.0000003"),)]


def test_fractions_sort_exactly_beyond_double_precision(frame):
    large_denominator = 7 * 10**12
    near_equal_fractions = [
        (large_denominator - 1 - offset, large_denominator - offset)
        for offset in range(50)
    ]
    cases = [
        *near_equal_fractions,
        (1, 3),
        (large_denominator // 7, large_denominator // 7 * 3),
        (0, 5),
        (5, 5),
    ]
    sorted_df = frame("part bigint, whole bigint", cases).orderBy(
        *fraction_sort_keys("part", "whole"), desc("whole")
    )
    assert collect_rows(sorted_df) == sorted(
        cases, key=lambda case: (Fraction(*case), -case[1])
    )
