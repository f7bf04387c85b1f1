"""Lenient fallback parser for free-form dates that `read_date` rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    str_to_map,
    struct,
    trim,
    try_element_at,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
)

from basketflow.functions.text import WHITESPACE

# Portuguese and English month names with their abbreviations, January to December.
MONTH_NAMES = (
    "janeiro january jan",
    "fevereiro february fev feb",
    "março marco march mar",
    "abril april abr apr",
    "maio may mai",
    "junho june jun",
    "julho july jul",
    "agosto august ago aug",
    "setembro september set sept sep",
    "outubro october out oct",
    "novembro november nov",
    "dezembro december dez dec",
)

# Tokens ignored during parsing: weekdays, prepositions and ordinal suffixes.
_FILLER_PATTERN = (
    r"(?U)\b(?:(?:segunda|terça|quarta|quinta|sexta)(?:-feira)?|sábado|domingo|seg|ter|qua|qui|sex|sáb|dom"
    r"|(?:mon|tues|wednes|thurs|fri|satur|sun)day|mon|tue|wed|thu|fri|sat|sun|de|of|às|at)\b"
    r"|(?<=\d)(?:st|nd|rd|th|º|°)"
)

# Matches a trailing time of day: hour, minute, and optional second, AM/PM marker and time zone.
_TIME_PATTERN = (
    r"(?<=\d)(?:t|,? (?:às |at )?)(\d\d?)[:h](\d\d)(?::([0-5]\d(?:\.\d+)?))? ?([ap]m)?"
    r" ?(?:z|utc|gmt|[+-]\d\d:?\d\d)?\z"
)


def with_free_form_date(
    df: DataFrame, input_col: str, output_col: str, current_year: int
) -> DataFrame:
    """Parse `input_col` into the timestamp column `output_col`, which is null for incomplete or invalid dates.

    Ambiguous dates are parsed month first, as in `read_date`. Two-digit years resolve to the
    100-year window ending ten years after `current_year`. Time zones are ignored rather than
    converted, because order times are local wall-clock times.
    """
    temp_cols = {
        "_text": trim(regexp_replace(lower(input_col), f"[{WHITESPACE}]+", " ")),
        "_words": _tokenize_date(col("_text")),
        "_day": _parse_date_parts(col("_words"), current_year + 10),
    }
    for col_name, expression in temp_cols.items():
        df = df.withColumn(col_name, expression)
    timestamp = try_make_timestamp_ntz(
        "_day.year", "_day.month", "_day.day", *_parse_time_parts(col("_text"))
    )
    return df.withColumn(output_col, timestamp).drop(*temp_cols)


def _tokenize_date(text: Column) -> Column:
    date_text = regexp_replace(
        regexp_replace(text, _TIME_PATTERN, ""), _FILLER_PATTERN, " "
    )
    delimited_text = regexp_replace(date_text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1 $2 $3")
    return regexp_extract_all(delimited_text, lit(r"\d+|[^\d ,./'-]+"), 0)


def _parse_date_parts(tokens: Column, window_end_year: int) -> Column:
    """Parse exactly three tokens into a struct of `year`, `month` and `day`."""
    first, second, third = (get(tokens, position) for position in range(3))
    is_year_first = first.rlike(r"\A\d{4}\z")
    is_day_first = (first.try_cast("int") > 12) | second.try_cast("int").isNull()
    year = when(is_year_first, first).otherwise(third)
    month = when(is_year_first | is_day_first, second).otherwise(first)
    day = when(is_year_first, third).when(is_day_first, first).otherwise(second)

    expanded_year = window_end_year - pmod(window_end_year - year.try_cast("int"), 100)
    full_year = when(year.rlike(r"\A[12]\d{3}\z"), year.try_cast("int")).when(
        length(year) == 2, expanded_year
    )
    month_mapping = ",".join(
        f"{name}:{number}"
        for number, names in enumerate(MONTH_NAMES, 1)
        for name in names.split()
    )
    month_number = coalesce(
        try_element_at(str_to_map(lit(month_mapping)), month), month
    ).try_cast("int")
    date_parts = struct(
        full_year.alias("year"),
        month_number.alias("month"),
        day.try_cast("int").alias("day"),
    )
    return when(size(tokens) == 3, date_parts)


def _parse_time_parts(text: Column) -> list[Column]:
    """Extract the hour, minute and second, defaulting to 0 if the text has no time."""
    hour, minute, second, am_pm = (
        regexp_extract(text, _TIME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    hour = zeroifnull(hour.try_cast("int"))
    return [
        when((am_pm == "pm") & (hour < 12), hour + 12)
        .when((am_pm == "am") & (hour == 12), 0)
        .otherwise(hour),
        zeroifnull(minute.try_cast("int")),
        zeroifnull(second.try_cast("decimal(8,6)")),
    ]
