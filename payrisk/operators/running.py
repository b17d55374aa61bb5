"""Sums over the payments that are present at a time, from running totals.

Each payment is entered twice on a timeline: added when it starts to count and taken away when it stops.
A running total over the entries then gives the sum at any moment, in time linear in the entries, however
many payments count at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from payrisk.operators.kpis import exact_money, has_exact_money

# Amounts beyond those that `exact_money` holds, up to this one, are exact in a second decimal. What is taken
# away then leaves nothing behind. Only still larger amounts are added and taken away as doubles.
LARGE_DECIMAL = "decimal(38,2)"
LARGE_BELOW = 1e30


def present_count(condition: Column, sign: Column, running: WindowSpec) -> Column:
    """How many entries that meet a condition count at a row's time; `sign` is 1 for added and -1 for removed ones."""
    return F.sum(F.when(condition, sign).otherwise(0)).over(running)


def present_amount(amount: Column, sign: Column, running: WindowSpec) -> Column:
    """Sum of the amounts that count at a row's time; NULL if there is none, NaN and infinities as in a plain sum."""
    infinity = F.lit(float("inf"))

    def signed(value: Column) -> Column:
        return F.when(sign < 0, -value).otherwise(value)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(signed(value)).over(running).cast("double"), F.lit(0.0))

    size = F.abs(amount)
    large = ~has_exact_money(amount) & (size < LARGE_BELOW)
    huge = (size >= LARGE_BELOW) & (size < infinity)
    finite = total(exact_money(amount)) + total(F.when(large, amount.cast(LARGE_DECIMAL)))
    finite = finite + F.when(present_count(huge, sign, running) > 0, total(F.when(huge, amount))).otherwise(0.0)
    above, below = (present_count(amount == x, sign, running) > 0 for x in (infinity, -infinity))
    return (
        F.when(present_count(amount.isNotNull(), sign, running) == 0, None)
        .when((present_count(F.isnan(amount), sign, running) > 0) | (above & below), float("nan"))
        .when(above, infinity)
        .when(below, -infinity)
        .otherwise(finite)
    )
