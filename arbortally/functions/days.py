"""Timestamp-to-date conversion that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: Column | str) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    epoch_days = (
        epoch_micros - F.pmod(epoch_micros, F.lit(_MICROS_PER_DAY))
    ) / _MICROS_PER_DAY
    return F.date_from_unix_date(epoch_days.cast("int"))
