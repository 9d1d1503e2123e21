"""Aggregate expressions with exact, order-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are summed as decimals so that totals do not depend on row order.
PRICE_DECIMAL = "decimal(28,6)"


def exact_price(price: Column | str = "price") -> Column:
    """The price as an exact decimal, NULL when it is NULL, NaN or out of range."""
    col = F.col(price) if isinstance(price, str) else price
    return col.try_cast(PRICE_DECIMAL)


def exact_sum(price: Column | str = "price") -> Column:
    """Sum of the prices that are neither NULL nor NaN, as a double; NULL when there are none.

    Exact for all prices that the decimal type holds; larger ones are added as doubles.
    """
    col = F.col(price) if isinstance(price, str) else price
    exact = F.sum(exact_price(col)).cast("double")
    beyond = F.sum(F.when(exact_price(col).isNull() & ~F.isnan(col), col))
    return F.coalesce(exact + beyond, exact, beyond)


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))


def summable(price: Column | str = "price") -> Column:
    """True for a price that is neither NULL nor NaN."""
    col = F.col(price) if isinstance(price, str) else price
    return col.isNotNull() & ~F.isnan(col)
