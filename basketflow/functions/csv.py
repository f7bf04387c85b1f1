"""Column expressions for CSV parsing and type inference.

Spark's CSV reader supports only one null token and silently drops extra fields, so exports
are read as text lines and split with these expressions, in both batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

from basketflow.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN

# Field values that are treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Candidate types for schema inference, narrowest first, mapped to their bits in `compatible_type_mask`.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}

_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_DELIMITED_FIELD = rf",((?:{_QUOTED})?+[^,]*+)"
_QUOTED_AND_REST = rf"(?s)\A{_QUOTED}(.*)"
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTE = (
    rf'\A(?:(?:{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}\z'
)
_UNQUOTE_SQL = f"""CASE WHEN startswith({{field}}, '"')
    THEN replace(regexp_extract({{field}}, r'{_QUOTED_AND_REST}', 1), '""', '"')
         || regexp_extract({{field}}, r'{_QUOTED_AND_REST}', 2)
    ELSE {{field}} END"""
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Commas inside quoted fields are not delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_DELIMITED_FIELD), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def ends_in_quote(line: Column, starts_in_quote: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    prefixed_line = concat(lit('"'), line) if starts_in_quote else line
    return when(line.contains('"'), prefixed_line.rlike(_ENDS_IN_QUOTE)).otherwise(
        starts_in_quote
    )


def unquote(col_name: str) -> Column:
    """Remove CSV quoting from a column. A field is treated as quoted only if it starts with a quote."""
    return expr(_UNQUOTE_SQL.format(field=col_name))


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value tokens in a string column with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"CASE WHEN {col_name} NOT IN ({tokens}) THEN {col_name} END")


def with_header_names(df: DataFrame, line_col: str) -> DataFrame:
    """Parse the header in `line_col` into a `names` array column, removing quotes and the byte-order mark."""
    split_df = df.withColumn(
        "names", split_fields(regexp_replace(line_col, "\\A\ufeff", ""))
    )
    return split_df.withColumn(
        "names", expr(f"transform(names, name -> {_UNQUOTE_SQL.format(field='name')})")
    )


def compatible_type_mask(col_name: str) -> Column:
    """Return a `TYPE_BITS` mask of the types each value can be parsed as. Null fits any type and returns null."""
    bigint_bit, double_bit, boolean_bit = TYPE_BITS.values()
    return expr(
        f"""CASE WHEN {col_name} RLIKE r'{INTEGER_PATTERN}' AND try_cast({col_name} AS BIGINT) IS NOT NULL THEN {bigint_bit | double_bit}
                 WHEN {col_name} RLIKE r'{NUMBER_PATTERN}' THEN {double_bit}
                 WHEN {col_name} RLIKE r'{_BOOLEAN}' THEN {boolean_bit}
                 WHEN {col_name} IS NOT NULL THEN 0 END"""
    )


def narrowest_type(bits: int | None) -> str:
    """Return the narrowest type in the mask `bits`, or string if the mask is 0 or None (an all-null column)."""
    return next(
        (type_name for type_name, bit in TYPE_BITS.items() if bits and bits & bit),
        "string",
    )
