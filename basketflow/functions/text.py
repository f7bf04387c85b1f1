"""Column expressions for encoding repair, trimming and text normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    encode,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    try_validate_utf8,
    when,
)

# (mojibake, replacement) pairs for accented UTF-8 characters decoded as Latin-1, applied in order.
ACCENT_REPAIRS = (("Ã§Ã£", "çã"), ("Ã´", "ô"), ("Ã¡", "á"), ("Ã©", "é"), ("Ã", "á"))

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Units of weight, volume, length and count used in pack sizes.
UNITS = ("mg", "g", "kg", "ml", "l", "mm", "cm", "m", "un")


def repair_accents(
    text: Column, repairs: Sequence[tuple[str, str]] = ACCENT_REPAIRS
) -> Column:
    """Fix mojibake by applying `repairs` in order. The last default is lossy: it turns 'PÃO' into 'PáO'."""
    for mojibake, replacement in repairs:
        text = replace(text, lit(mojibake), lit(replacement))
    return text


def undo_latin1_decoding(text: Column) -> Column:
    """Encode text as Latin-1 and decode it as UTF-8. Return null if either step is invalid."""
    latin1_bytes = encode(text, "ISO-8859-1")
    return when(
        ~text.rlike(r"[^\x00-\xFF]"), try_validate_utf8(latin1_bytes.cast("string"))
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return btrim(text, lit(WHITESPACE))


def fold(text: Column) -> Column:
    """Normalize text for comparison: apply NFC, lowercase, and collapse and trim whitespace."""
    # Spark has no Unicode normalization function, but it bundles ICU for collation support.
    nfc_text = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    collapsed_text = regexp_replace(lower(nfc_text), f"[{WHITESPACE}]+", " ")
    return when(text.isNotNull(), trim(collapsed_text))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for text shorter than three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def extract_pack_sizes(product_name: Column) -> Column:
    """Extract and normalize the numbers and units in a product name: 'Arroz 1,5 KG x2' becomes '1.5kg 2'."""
    sizes = regexp_extract_all(
        fold(product_name),
        lit(rf"\d+(?:[.,]\d+)*(?: ?(?:{'|'.join(UNITS)})(?!\p{{L}}))?"),
        0,
    )
    return array_join(transform(sizes, lambda size: translate(size, ", ", ".")), " ")
