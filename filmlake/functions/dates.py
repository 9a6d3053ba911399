"""Year arithmetic over text years: ages and spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.casts import INTEGER_PATTERN, safe_int


def age(birth: Column, death: Column, as_of_year: int, null_death_is_alive: bool = False) -> Column:
    """Age in years from text birth and death years.

    Unusable birth year: NULL. Death year present but unusable: as_of_year minus birth.
    Otherwise death minus birth, which is NULL when death is missing and may be negative.
    A difference beyond 32 bits is NULL. With ``null_death_is_alive`` a missing death year also counts as alive.
    """
    born = safe_int(birth)
    alive_since = F.try_subtract(F.lit(as_of_year), born)
    bad_birth = birth.isNull() | ~birth.rlike(INTEGER_PATTERN)
    bad_death = death.isNotNull() & ~death.rlike(INTEGER_PATTERN)
    result = F.when(bad_birth, F.lit(None).cast("int")).when(bad_death, alive_since)
    if null_death_is_alive:
        result = result.when(death.isNull(), alive_since)
    return result.otherwise(F.try_subtract(safe_int(death), born)).cast("int")


def year_span(start: Column, end: Column, as_of_year: int) -> Column:
    """Years from start to end, or to ``as_of_year`` while still open; 0 without a start,
    NULL beyond 32 bits."""
    return (F.when(start.isNull(), F.lit(0))
            .when(end.isNull(), F.try_subtract(F.lit(as_of_year), start))
            .otherwise(F.try_subtract(end, start))).cast("int")
