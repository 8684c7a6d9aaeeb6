"""JSON helpers over raw document text, built on Spark's VARIANT type.

A rating counts only when it is a JSON *number*: quoted numbers, booleans,
nulls, arrays and objects are skipped. ``try_variant_get(..., 'double')``
alone would coerce ``"5"`` and ``true``, so the variant's own type is checked
first.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The four rating criteria of a review, in display order.
RATING_KEYS = ("cleanliness", "location", "service", "value_for_money")

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parsed(text: Column) -> Column:
    """VARIANT of a text that is one JSON value and nothing else, NULL for any other text.

    The parser ignores what follows the first value. So the text is parsed as
    the first element of an array that must end right after it, with a digest of
    the text, which the text itself can't hold, as its second element.
    Where an object repeats a key, the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(both, F.lit("$[1]"), "string") == mark
    return F.when(alone, F.try_variant_get(both, F.lit("$[0]"), "variant"))


def is_json_object(v: Column) -> Column:
    """True when a parsed VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_number(v: Column, key: str) -> Column:
    """DOUBLE under top-level ``key`` of a parsed object when it is a JSON number, else NULL."""
    field = F.try_variant_get(v, F.lit(f"$.{key}"), "variant")
    return F.when(
        is_json_object(v) & F.schema_of_variant(field).rlike(_NUMBER_TYPES),
        F.try_variant_get(field, F.lit("$"), "double"),
    )


def ratings_columns(v: Column) -> dict[str, Column]:
    """The four typed rating columns of a parsed ratings VARIANT."""
    return {k: json_number(v, k) for k in RATING_KEYS}
