"""Guarded casts: text becomes a typed value only when it has the expected shape, else NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a text the integer columns accept; the whole text must match.
INTEGER_PATTERN = r"\A[-+0-9]+\z"
# Shape of a text the rating column accepts; the whole text must match.
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
RATING_TYPE = "decimal(18,6)"


def safe_int(col: Column) -> Column:
    """Text to a 32-bit integer when it is made of digits and signs and fits, else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def safe_decimal(col: Column, type_name: str = RATING_TYPE) -> Column:
    """Text to a decimal when it is digits with an optional fraction, else NULL."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast(type_name))


def flag(col: Column, true_token: str, false_token: str) -> Column:
    """Two exact tokens to true and false; anything else, NULL included, to NULL."""
    return (F.when(col == F.lit(true_token), F.lit(True))
            .when(col == F.lit(false_token), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))
