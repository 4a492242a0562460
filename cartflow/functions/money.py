"""Money arithmetic in exact decimals.

Amounts travel as doubles on the wire, but every sum, ratio and comparison
here is done in ``decimal(28,2)`` cents and turned back into a double only in
the final projection, so totals carry no binary noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.functions.time import _col

MONEY = "decimal(28,2)"
#: The type of amounts that are shown as decimals.
SHOWN = "decimal(18,2)"
_WHOLE = "decimal(38,0)"


def cents(c: Column | str) -> Column:
    """A double amount rounded half up to cents as ``decimal(28,2)``.

    The double's shortest decimal text is what gets rounded, so 1.005 gives
    1.01 and -0.125 gives -0.13. NaN, infinities, nulls and values of 1e26
    or more give null.
    """
    return _col(c).try_cast(MONEY)


def amount(c: Column | str = "total_amount") -> Column:
    """The amount used in every total: ``total_amount`` in cents, or null."""
    return cents(c)


def money_double(c: Column | str) -> Column:
    """A decimal amount as a double, for output."""
    return _col(c).cast("double")


def half_up_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both sides are cents decimals. The quotient is taken by integral division
    on the unscaled values, so no intermediate rounding can push a result
    across a half-way point. Null when either side is null or the denominator
    is zero.
    """
    num = (numerator * F.lit(100)).cast(_WHOLE) * F.lit(10**scale).cast(_WHOLE)
    den = (denominator * F.lit(100)).cast(_WHOLE)
    abs_num = F.abs(num).cast(_WHOLE)
    abs_den = F.abs(den).cast(_WHOLE)
    units = F.call_function("div", (abs_num * 2 + abs_den).cast(_WHOLE), (abs_den * 2).cast(_WHOLE))
    signed = F.when((num < 0) != (den < 0), -units).otherwise(units)
    return F.when(den != 0, signed.cast(_WHOLE) / F.lit(10**scale))


def dollar_text(c: Column | str) -> Column:
    """Money as display text: ``$18,457.50``, ``$0.00``, ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(cents(c), 2))
