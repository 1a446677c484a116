"""Exact ratios rounded half up, as decimals.

Spark's decimal division keeps a limited number of digits before rounding,
so a ratio is computed with integer arithmetic instead:
``round_half_up(n / d, s) = sign * floor((2 * |n| * 10^s + |d|) / (2 * |d|)) / 10^s``,
with the floor taken exactly through the remainder.
Numerator and denominator are widened to DECIMAL(38,0) first, so sums of
cents cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: Column | str, denominator: Column | str, scale: int,
          on_zero=0, precision: int = 10) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places.

    Returns ``on_zero`` (a number or None) when the denominator is 0 and null
    when either side is null.  The result type is DECIMAL(precision, scale).
    """
    n = _c(numerator).cast(_WIDE)
    d = _c(denominator).cast(_WIDE)
    unit = 10 ** scale
    an = F.abs(n)
    # A zero denominator is answered by ``on_zero``; null keeps ANSI mode from
    # raising inside the unused branch.
    ad = F.when(d != 0, F.abs(d))
    x = an * F.lit(2 * unit).cast(_WIDE) + ad
    y = ad * F.lit(2).cast(_WIDE)
    # x - x % y is a multiple of y, so this division is exact.
    q = ((x - x % y) / y).cast(_WIDE)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (q * sign).cast(_WIDE) / F.lit(unit).cast(_WIDE)
    out_type = f"decimal({precision},{scale})"
    zero = F.lit(None).cast(out_type) if on_zero is None else F.lit(on_zero).cast(out_type)
    return (F.when(d.isNull() | n.isNull(), F.lit(None).cast(out_type))
             .when(d == 0, zero)
             .otherwise(value.cast(out_type)))


def trade_kpis(gmv: str = "gmv", refund: str = "refund_amount",
               orders: str = "order_count", payers: str = "pay_user_count",
               new_users: str = "new_user_count") -> dict[str, Column]:
    """Refund rate, average order value and new-user ratio of a trade row.

    With gross = gmv + refund: refund_rate = refund / gross (4 places),
    aov = gross / orders (2 places, cents), new_user_ratio = new users /
    payers (4 places); each is 0 on a zero denominator.
    """
    gross = F.col(gmv) + F.col(refund)
    return {
        "refund_rate": ratio(F.col(refund), gross, 4),
        "aov": ratio(gross, F.col(orders), 2, precision=20),
        "new_user_ratio": ratio(F.col(new_users), F.col(payers), 4),
    }
