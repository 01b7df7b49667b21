"""Exact money arithmetic: amounts are converted to integer cents, summed and returned as decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_sql(amount: str) -> str:
    """Convert an amount to cents, rounding its shortest decimal representation half away from zero.

    Almost all amounts are already a whole number of cents and take the fast path, which is
    several times faster than the decimal cast needed for the rest.
    """
    rounded_cents = f"rint({amount} * 100)"
    exact_cents = f"bigint(CAST({amount} AS DECIMAL(18, 2)) * 100)"
    return (
        f"IF({rounded_cents} / 100 = {amount}, bigint({rounded_cents}), {exact_cents})"
    )


def from_cents_sql(cents: str) -> str:
    """Convert integer cents to a decimal amount."""
    return f"CAST(CAST({cents} AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2))"


def to_cents(amount: str) -> Column:
    return F.expr(cents_sql(amount))


def from_cents(cents: str) -> Column:
    return F.expr(from_cents_sql(cents))


def sum_as_cents(amount: str) -> Column:
    """Sum amounts as integer cents, for partial sums that are aggregated further."""
    return F.expr(f"sum({cents_sql(amount)})")


def sum_cents_as_money(cents: str) -> Column:
    """Sum a column of cents as a decimal amount, or 0 if there are no values."""
    return from_cents(f"coalesce(sum({cents}), 0)")


def sum_money(amount: str) -> Column:
    """Sum amounts exactly after rounding each to cents, or 0 if there are no values."""
    return sum_cents_as_money(cents_sql(amount))


def total_revenue() -> Column:
    """Sum ``total_amount`` exactly, as ``revenue``."""
    return sum_money("total_amount").alias("revenue")
