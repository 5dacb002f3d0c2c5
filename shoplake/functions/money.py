"""Money as whole cents.

Amounts arrive as doubles.  Summing doubles depends on partition order, so
every amount is rounded half away from zero to a cent, summed as a long and
shown in dollars at the end.  An average is the cent sum over the count,
rounded half away from zero to a cent.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def cents(amount: Column | str) -> Column:
    """Round an amount in dollars to whole cents (half away from zero)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount * 100).cast("long")


def dollars(cent_amount: Column | str) -> Column:
    """Show a whole-cent amount in dollars."""
    cent_amount = F.col(cent_amount) if isinstance(cent_amount, str) else cent_amount
    return (cent_amount / F.lit(100.0)).cast("double")


def round_to_cent(amount: Column | str) -> Column:
    """An amount rounded half away from zero to the cent, in dollars."""
    return dollars(cents(amount))


def cent_sum(amount: Column | str) -> Column:
    """Aggregate: exact sum of the amounts' cents (a long)."""
    return F.sum(cents(amount))


def average_cents(cent_total: Column | str, count: Column | str) -> Column:
    """Cent total over a count, rounded half away from zero; null for a zero count."""
    cent_total = F.col(cent_total) if isinstance(cent_total, str) else cent_total
    count = F.col(count) if isinstance(count, str) else count
    return F.round(F.try_divide(cent_total, count)).cast("long")
