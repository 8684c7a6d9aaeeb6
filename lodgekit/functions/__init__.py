"""Column expressions shared by the operators.

Everything here builds JVM-side ``Column`` expressions: no Python runs per row.
"""

from lodgekit.functions.dates import (
    day_number,
    exact_day,
    is_exact_day,
    month_start,
    search_span,
    utc_date,
    utc_midnight,
)
from lodgekit.functions.jsonvals import json_number, ratings_columns, is_json_object
from lodgekit.functions.money import MAX_MONEY, exact_total, fits_money, member_price, to_fixed2
from lodgekit.functions.text import (
    blank,
    destination_key,
    int_text,
    is_int_text,
    like_pattern,
    plain_bigint,
    plain_decimal_10_2,
    plain_int,
)

__all__ = [
    "MAX_MONEY",
    "blank",
    "day_number",
    "destination_key",
    "exact_day",
    "exact_total",
    "fits_money",
    "int_text",
    "is_exact_day",
    "is_int_text",
    "is_json_object",
    "json_number",
    "like_pattern",
    "member_price",
    "month_start",
    "plain_bigint",
    "plain_decimal_10_2",
    "plain_int",
    "ratings_columns",
    "search_span",
    "to_fixed2",
    "utc_date",
    "utc_midnight",
]
