"""UTC calendar fields of epoch seconds and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_date(col="ts") -> Column:
    """UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(col) / SECONDS_PER_DAY).cast("int"))


def epoch_year(col="ts") -> Column:
    return F.year(epoch_date(col))


def epoch_month(col="ts") -> Column:
    """First day of the UTC month of epoch seconds."""
    return F.trunc(epoch_date(col), "month")


def utc_date(col) -> Column:
    """UTC date of a timestamp."""
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(col)) / micros_per_day).cast("int"))
