"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.sources.schemas import MONEY, SHARE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces and lower-case (Unicode aware)."""
    return F.lower(F.trim(col(c)))


def gross_margin(price: str | Column, cost: str | Column) -> Column:
    """Unit price minus the line's total cost, rounded half up to 4 places."""
    return (col(price) - col(cost)).cast(MONEY)


def margin_share(price: str | Column, cost: str | Column) -> Column:
    """(price - cost) / price rounded to 4 places; NULL for a zero price or
    when the share does not fit decimal(8,4)."""
    p = col(price)
    return F.when(p > 0, ((p - col(cost)) / p).try_cast(SHARE))


def mean_of_decimal(c: str | Column) -> Column:
    """Mean as the exact decimal sum divided by the count, as a double."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)).cast("double"))


def day_of_week_sunday0(d: str | Column) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(col(d)) - 1


def abc_label(share: str | Column, a_limit: float = 0.80, b_limit: float = 0.95) -> Column:
    s = col(share)
    return F.when(s <= a_limit, "A").when(s <= b_limit, "B").otherwise("C")


def xyz_label(cov: str | Column, x_limit: float = 0.5, y_limit: float = 1.0) -> Column:
    c = F.coalesce(col(cov), F.lit(0.0))
    return F.when(c < x_limit, "X").when(c < y_limit, "Y").otherwise("Z")


def elasticity_label(e: str | Column) -> Column:
    """Label of a (rounded) price elasticity."""
    v = col(e)
    return (
        F.when(v > 0.1, "positive_or_invalid")
        .when(v > -0.2, "inelastic")
        .when(v > -1, "moderate")
        .otherwise("elastic")
    )
