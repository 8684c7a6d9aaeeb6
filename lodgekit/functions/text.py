"""Text predicates and parsers for raw request fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
_PLAIN_INT = r"^-?[0-9]+\z"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def blank(text: Column) -> Column:
    """NULL or empty text (white space is not empty)."""
    return text.isNull() | (text == F.lit(""))


def is_int_text(text: Column) -> Column:
    """Integer text, surrounding white space allowed, that fits an INT."""
    return F.coalesce(text.rlike(_INT_TEXT) & int_text(text).isNotNull(), F.lit(False))


def int_text(text: Column) -> Column:
    """INT value of integer text with optional surrounding white space, else NULL."""
    return F.when(text.rlike(_INT_TEXT), F.regexp_replace(text, r"\s", "").try_cast("int"))


def plain_int(text: Column) -> Column:
    """INT of text holding only an optional minus and digits, else NULL."""
    return F.when(text.rlike(_PLAIN_INT), text.try_cast("int"))


def plain_bigint(text: Column) -> Column:
    """BIGINT of text holding only an optional minus and digits, else NULL."""
    return F.when(text.rlike(_PLAIN_INT), text.try_cast("bigint"))


def plain_decimal_10_2(text: Column) -> Column:
    """DECIMAL(10,2) of plain decimal text (optional minus, at most two fraction digits), else NULL."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("decimal(10,2)"))


def like_pattern(destination: Column) -> Column:
    """Lower-cased ``%destination%`` LIKE pattern.

    ``%`` and ``_`` typed by the caller stay live wildcards. A backslash
    escapes the next character; before an ordinary character it is dropped,
    which is how the relational store reads it, where Spark's LIKE would
    reject the pattern.
    """
    wrapped = F.concat(F.lit("%"), destination, F.lit("%"))
    normal = F.regexp_replace(wrapped, r"(?s)(\\[\\%_])|\\(.)", "$1$2")
    return F.lower(normal)


def destination_key(destination: Column) -> Column:
    """Destination as a grouping key: full Unicode lower-casing, surrounding white space trimmed."""
    return F.regexp_replace(F.lower(destination), r"(?U)^\s+|\s+$", "")
