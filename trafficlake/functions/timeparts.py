"""Time buckets of request times.

Request times are ``decimal(13,3)`` epoch seconds.  Buckets are computed by
integer arithmetic on the epoch, so they are UTC whatever the session time
zone is, and a ``.999`` fraction never moves a time into the next bucket.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def epoch_seconds(date: Column) -> Column:
    """Whole epoch seconds (the fraction dropped towards minus infinity)."""
    return F.floor(date).cast("bigint")


def hour_index(date: Column) -> Column:
    """Hours since the epoch: the integer grouping key of a UTC clock hour."""
    return F.floor(date / SECONDS_PER_HOUR).cast("bigint")


def _unix_day(date: Column) -> Column:
    return F.floor(date / SECONDS_PER_DAY).cast("int")


def utc_day(date: Column) -> Column:
    """UTC calendar day of a request time, as ``date``."""
    return F.date_from_unix_date(_unix_day(date))


def day_floor(date: Column) -> Column:
    """Epoch second of the UTC midnight at or before ``date``."""
    return _unix_day(date).cast("bigint") * SECONDS_PER_DAY


def hour_of_day(date: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(hour_index(date), F.lit(24)).cast("int")


def hour_bucket(date: Column) -> Column:
    """UTC clock-hour label ``yyyy-MM-dd-HH``, e.g. ``2026-03-02-23``."""
    return F.concat(utc_day(date).cast("string"), F.lit("-"),
                    F.lpad(hour_of_day(date).cast("string"), 2, "0"))
