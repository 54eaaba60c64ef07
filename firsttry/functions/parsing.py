"""Strict parsing of the lines and fields of raw log files."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, substring, translate, when

from firsttry.functions.numeric import is_finite

# Formats of integers, decimals and UTC timestamps in raw files.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} "
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
)

BYTE_ORDER_MARK = "\ufeff"


def strip_bom_and_cr(line: Column) -> Column:
    """Strip one leading byte-order mark and one trailing carriage return, if present."""
    bom_len = line.startswith(BYTE_ORDER_MARK).cast("int")
    cr_len = line.endswith("\r").cast("int")
    trimmed = substring(line, bom_len + 1, length(line) - bom_len - cr_len)
    return when(bom_len + cr_len == 0, line).otherwise(trimmed)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only; ``lower`` would also fold homoglyphs such as the kelvin sign."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_field(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``; null if it is malformed or out of range."""
    if sql_type in ("int", "bigint"):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))
    if sql_type == "double":
        number = text.try_cast(sql_type)
        return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)
    if sql_type == "timestamp":
        return when(text.rlike(TIME_PATTERN), concat(text, lit("Z")).try_cast(sql_type))
    return text
