"""Exact decimal arithmetic helpers.

Ratios are computed on decimals and rounded half away from zero.  Spark's
decimal ``avg`` rounds to its own scale first, which can move the final
rounding by a cent, so means are always sum / count here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column, scale: int, precision: int = 20) -> Column:
    """``round(num / den, scale)`` as ``decimal(precision, scale)``; NULL when den is 0 or NULL.

    The operands are cast to ``decimal(20,2)`` and ``decimal(20,0)``, which
    makes Spark carry 20 fraction digits in the quotient; with counts below
    10**17 that is exact enough that the final half-up rounding never sees a
    pre-rounded digit.
    """
    quotient = F.try_divide(num.cast("decimal(20,2)"), den.cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean from a decimal sum and a row count, rounded half up."""
    return safe_ratio(total, count, scale)


def zero_fill(col: Column, zero: Column | int = 0) -> Column:
    """Replace NULL, e.g. after an outer join, with zero (a literal or a typed zero column)."""
    return F.coalesce(col, zero if isinstance(zero, Column) else F.lit(zero))


def id_number(product_id: Column, prefix: str = "product_") -> Column:
    """Remove every ``prefix`` and read the rest as a number rounded to a whole.

    ``product_007`` gives 7 and ``product_12.5`` gives 13; text that is not a
    number gives NULL.
    """
    stripped = F.replace(product_id, F.lit(prefix), F.lit(""))
    return stripped.try_cast("decimal(38,0)").try_cast("bigint")
