"""Money expressions.

Stored amounts are ``DECIMAL(10,2)``. The member price shown to signed-in
searchers is computed the way the booking front end does it: a *double*
product rounded to cents half away from zero from its exact binary value.
Spark's ``round`` and ``format_number`` each get some cents wrong on their
own; together, split on whether the double sits exactly on a representable
tie, they agree with that rule for every price.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest magnitude a DECIMAL(10,2) column holds.
MAX_MONEY = Decimal("99999999.99")

MEMBER_DISCOUNT_FACTOR = 0.85


def to_fixed2(x: Column) -> Column:
    """Round a double to cents, half away from zero on its exact binary value, as DECIMAL(10,2)."""
    exact_tie_possible = (x * F.lit(8.0)) == F.floor(x * F.lit(8.0))
    rounded = F.round(x, 2).try_cast("decimal(10,2)")
    formatted = F.call_function("format_number", x, F.lit("0.00")).try_cast("decimal(10,2)")
    return F.when(exact_tie_possible, rounded).otherwise(formatted)


def member_price(price: Column, is_member: Column) -> Column:
    """List price, or 15% off for signed-in callers (shown, never charged)."""
    discounted = to_fixed2(price.cast("double") * F.lit(MEMBER_DISCOUNT_FACTOR))
    return F.when(is_member, discounted).otherwise(price)


def exact_total(price: Column, nights: Column) -> Column:
    """Exact ``price × nights`` as DECIMAL(21,2); no rounding takes place."""
    return price.cast("decimal(10,2)") * nights.cast("decimal(10,0)")


def fits_money(amount: Column) -> Column:
    """True when ``amount`` fits DECIMAL(10,2)."""
    return F.abs(amount) <= F.lit(MAX_MONEY)
