"""Release-date classes and day-to-timestamp conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
_YEAR = r"^[0-9]{4}\z"


def full_release_date(text: Column) -> Column:
    """The date of a ``YYYY-MM-DD`` text that names a real calendar day, else NULL."""
    return F.when(text.rlike(_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def release_precision(text: Column) -> Column:
    """How a release date is written: 'day', 'month', 'year', 'null' or 'other'."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(full_release_date(text).isNotNull(), F.lit("day"))
        .when(text.rlike(_MONTH), F.lit("month"))
        .when(text.rlike(_YEAR), F.lit("year"))
        .otherwise(F.lit("other"))
    )


def midnight(day: Column) -> Column:
    """Midnight of a DATE as TIMESTAMP_NTZ, the repeatable clock of a daily load."""
    return day.cast("timestamp_ntz")
