"""Date expressions for tag timestamps. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def release_date(tagged_at: Column, seen_at: Column) -> Column:
    """Return the UTC date a tag was created, falling back to the date it was observed."""
    return utc_date(coalesce(tagged_at, seen_at))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    epoch_days = call_function("div", midnight_micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(epoch_days.cast("int"))


def is_late(tagged_at: Column, seen_at: Column) -> Column:
    """Check whether a tag was observed more than a day after creation. False for undated tags."""
    delay_micros = unix_micros(seen_at) - unix_micros(tagged_at)
    return coalesce(delay_micros > _MICROS_PER_DAY, lit(False))
