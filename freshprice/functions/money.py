"""Decimal arithmetic for prices, rates and scores.

Every rounding here is half up on exact decimal values, so a price and its
discount give the same cents whatever engine computes them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value, precision: int = 6, scale: int = 4) -> Column:
    """A decimal literal (never a double)."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def round_half_up(col: Column, places: int, precision: int = 15) -> Column:
    """Round a decimal half up and fix its type to decimal(precision, places)."""
    return F.round(col, places).cast(f"decimal({precision},{places})")


def exact_decimal(col: Column, precision: int = 20, scale: int = 10) -> Column:
    """A double as the shortest decimal that prints like it, so 0.545 rounds to 0.55."""
    return col.cast("string").try_cast(f"decimal({precision},{scale})")


def marked_down_price(price: Column, discount: Column) -> Column:
    """price * (1 - discount), half up to cents, as decimal(15,2)."""
    return round_half_up(price * (F.lit(1) - discount), 2)


def clip(col: Column, low, high) -> Column:
    """Clamp to [low, high]; null stays null (``least``/``greatest`` alone would not)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, low), high))


def clip_score(col: Column, low: float, high: float) -> Column:
    """Clamp a double score to [low, high]; null and NaN become null instead of a bound."""
    return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(col, F.lit(float(low))), F.lit(float(high)))
    )
