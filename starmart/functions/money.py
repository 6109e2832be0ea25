"""Monetary amounts as integer cents, so sums do not depend on task completion order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

MAX_AMOUNT = 1e9


def to_cents(column_name: str) -> Column:
    """Convert a dollar column to cents, rounding half away from zero.

    Null, NaN and magnitudes above ``MAX_AMOUNT`` are treated as meter errors and become 0.
    """
    amount = col(column_name)
    scaled = amount * 100
    # trunc(2x) - trunc(x) rounds exactly to the nearest integer without a BigDecimal per value.
    rounded = (scaled * 2).cast("long") - scaled.cast("long")
    return when(F.abs(amount) <= MAX_AMOUNT, rounded).otherwise(0)
