"""Exact money arithmetic.

Summing doubles gives results that change with the order of addition, so with
the partitioning. Sums here are exact: prices in whole cents, as nearly all are,
add up as integers, which stay in Spark's fast fixed-width aggregation buffers,
and all others as decimals with twelve places. A total that doesn't fit raises
an error; NaN and infinities aren't prices and count as missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact totals between aggregations.
TOTAL_TYPE = "decimal(38,12)"
# One digit less, so that the sum of two keeps all places.
_ADDEND_TYPE = "decimal(37,12)"
# Reconciliation compares values as written, with ten decimals of headroom.
COMPARE_TYPE = "decimal(38,10)"
#: Below this, a double still tells neighbouring cents apart.
LARGEST_IN_CENTS = 1e13


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(price: Column | str) -> Column:
    """The price, NULL if it is NaN or infinite."""
    p = _col(price)
    return F.when(F.abs(p) < float("inf"), p)


def exact_total(price: Column | str) -> Column:
    """Exact sum of the non-null prices as a decimal, NULL when there are none."""
    p = _col(price)
    cents = F.rint(p * 100)
    whole = (F.abs(p) < LARGEST_IN_CENTS) & (cents / 100 == p)
    in_cents = F.sum(F.when(whole, cents.cast("bigint"))).cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    others = F.sum(F.when(~whole, finite(p).cast(TOTAL_TYPE)))
    return added(in_cents.cast(TOTAL_TYPE), others)


def added(a: Column, b: Column) -> Column:
    """The sum of two exact totals, NULL only when both are."""
    return F.coalesce(a.cast(_ADDEND_TYPE) + b.cast(_ADDEND_TYPE), a, b)


def money(total: Column | str) -> Column:
    """An exact total as the nearest double."""
    return _col(total).cast("double")


def exact_sum(price: Column | str) -> Column:
    """Exact sum of the non-null prices as a double, NULL when there are none."""
    return money(exact_total(price))


def exact_mean(price: Column | str) -> Column:
    """Exact sum divided by the count of non-null prices, NULL when none."""
    return F.try_divide(exact_sum(price), F.count(finite(price)))


def within_cent(left: Column | str, right: Column | str) -> Column:
    """True when both amounts are NULL or equal, or their written values differ by under 0.01."""
    lv, rv = _col(left), _col(right)
    diff = F.abs(lv.try_cast(COMPARE_TYPE) - rv.try_cast(COMPARE_TYPE))
    return lv.eqNullSafe(rv) | F.coalesce(diff < F.lit(0.01).cast(COMPARE_TYPE), F.lit(False))
