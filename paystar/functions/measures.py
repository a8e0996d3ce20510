"""Shared mart measures, each defined once, with exact decimal rounding.

``avg`` of a decimal is already rounded to 6 places, so a rounded mean would be
rounded twice; means and percentages are computed from exact sums and counts
and rounded once, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM = "decimal(28,2)"
RATIO = "decimal(38,2)"


def _zero() -> Column:
    return F.lit(0).cast(SUM)


def n() -> Column:
    """Row count, refunds and errored rows included."""
    return F.count(F.lit(1))


def gross(amount: str = "amount", is_refund: str = "is_refund") -> Column:
    """Sum of non-refund amounts; 0 when nothing qualifies."""
    return F.coalesce(F.sum(F.when(~F.col(is_refund), F.col(amount))), _zero()).cast(SUM)


def refunded(amount: str = "amount", is_refund: str = "is_refund") -> Column:
    """Sum of refund magnitudes; 0 when there is none."""
    return F.coalesce(F.sum(F.when(F.col(is_refund), F.abs(F.col(amount)))), _zero()).cast(SUM)


def net(amount: str = "amount") -> Column:
    """Signed sum of amounts (NULL when every amount is NULL)."""
    return F.sum(F.col(amount)).cast(SUM)


def net_or_zero(amount: str = "amount") -> Column:
    return F.coalesce(net(amount), _zero())


def refunds(is_refund: str = "is_refund") -> Column:
    """Number of refunds."""
    return F.count_if(F.col(is_refund))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to 2 places, halves away from zero; NULL if count is 0."""
    return F.round(F.try_divide(total.cast("decimal(24,2)"), count), 2).cast(RATIO)


def avg_sale(amount: str = "amount", is_refund: str = "is_refund") -> Column:
    """Mean non-refund amount to 2 places; NULL when there is none."""
    sale = F.when(~F.col(is_refund), F.col(amount))
    return exact_mean(F.sum(sale), F.count(sale))


def pct(a: Column, b: Column) -> Column:
    """``100 * a / b`` to 2 places, halves away from zero; NULL when ``b`` is 0."""
    hundred = F.lit(100).cast("decimal(3,0)")
    return F.round(
        F.try_divide(a.cast("decimal(20,2)") * hundred, b.cast("decimal(20,2)")), 2
    ).cast(RATIO)
