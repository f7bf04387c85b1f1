"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    month,
    nullifzero,
    pmod,
    regexp_extract,
    regexp_replace,
    trim,
    trunc,
    try_make_timestamp_ntz,
    when,
    year,
)

_YEAR = r"((?!0000)\d{4})"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(\d\d?)"
_TIME = r"( \d\d?:\d\d(?::\d\d)?)?"

# Supported formats in priority order, as (regex, replacement) pairs that normalize to year-month-day.
DATE_FORMATS = (
    (rf"{_MONTH}/{_DAY}/{_YEAR}{_TIME}", "$3-$1-$2$4"),
    (rf"{_YEAR}-{_MONTH}-{_DAY}(?:{_TIME}|T\d\d?:\d\d:\d\d)", "$0"),
    (rf"{_YEAR}/{_MONTH}/{_DAY}{_TIME}", "$1-$2-$3$4"),
    (rf"{_DAY}/{_MONTH}/{_YEAR}{_TIME}", "$3-$2-$1$4"),
)

# Portuguese month names, January to December.
PORTUGUESE_MONTHS = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()
# First year of the 100-year window used to resolve two-digit years.
TWO_DIGIT_YEAR_START = 1975

# Regex for each field allowed in a custom date format.
_FIELD_PATTERNS = {
    "yyyy": _YEAR,
    "yy": r"(\d\d)",
    "MMMM": f"({'|'.join(PORTUGUESE_MONTHS)})",
    "M": _MONTH,
    "d": _DAY,
}


def read_date(text: Column, further_forms: Sequence[str] = ()) -> Column:
    """Parse a date string, month first if ambiguous. Return null for unsupported formats and invalid dates.

    The format is selected by regex so that each value is parsed once. Trying parsers in sequence
    would raise and catch an exception for every mismatch.

    Unparsed values fall back to the custom formats in `further_forms`, in order, such as 'd/M/yy'
    or 'd de MMMM de yyyy'. These are case-insensitive and date-only, so the time is set to midnight.
    """
    text = trim(text)
    candidates = []
    for pattern, replacement in DATE_FORMATS:
        anchored_pattern = rf"\A{pattern}\z"
        candidates.append(
            when(
                text.rlike(anchored_pattern),
                regexp_replace(text, anchored_pattern, replacement),
            )
        )
    timestamp = coalesce(*candidates).try_cast("timestamp_ntz")
    return coalesce(
        timestamp,
        *(
            _parse_with_format(lower(text), date_format)
            for date_format in further_forms
        ),
    )


def truncate_to_day(timestamp_col: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_quarter(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the quarter."""
    return trunc(truncate_to_day(timestamp_col), "quarter")


def month_index(timestamp_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return year(timestamp_col) * 12 + month(timestamp_col) - 1


def _parse_with_format(text: Column, date_format: str) -> Column:
    tokens = re.findall(r"[^\W\d_]+|.", date_format)
    fields = [token for token in tokens if token in _FIELD_PATTERNS]
    if sorted(field[0] for field in fields) != ["M", "d", "y"]:
        raise ValueError(
            f"the date form {date_format!r} needs one each of d, M or MMMM, and yy or yyyy"
        )
    pattern = "".join(
        _FIELD_PATTERNS.get(token) or re.escape(token.lower()) for token in tokens
    )
    date_parts = {}
    for group, field in enumerate(fields, 1):
        extracted = regexp_extract(text, rf"\A{pattern}\z", group)
        if field == "MMMM":
            extracted = nullifzero(array_position(lit(PORTUGUESE_MONTHS), extracted))
        number = extracted.try_cast("int")
        date_parts[field[0]] = (
            TWO_DIGIT_YEAR_START + pmod(number - TWO_DIGIT_YEAR_START, 100)
            if field == "yy"
            else number
        )
    return try_make_timestamp_ntz(
        date_parts["y"], date_parts["M"], date_parts["d"], *[lit(0)] * 3
    )
