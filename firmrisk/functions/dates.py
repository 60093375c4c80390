"""Column expressions for founding dates and firm age."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_add,
    datediff,
    floor,
    lit,
    regexp_extract,
    when,
)

from firmrisk.functions.columns import ColumnOrName, as_column

DAYS_PER_YEAR = 365.25
SPREADSHEET_EPOCH = datetime.date(1899, 12, 30)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any trailing time. Return null if it is invalid."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def date_from_serial(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a date, or null outside the years 1 to 9999."""
    serial = as_column(serial)
    min_serial, max_serial = (
        (day - SPREADSHEET_EPOCH).days for day in (datetime.date.min, datetime.date.max)
    )
    in_range = (serial >= min_serial) & (serial < max_serial + 1)
    return when(
        in_range, date_add(lit(SPREADSHEET_EPOCH), floor(serial).try_cast("int"))
    )


def age_in_days(founding_date: ColumnOrName, as_of: datetime.date | Column) -> Column:
    """Return the number of days since founding, negative if the founding date is after `as_of`."""
    return datediff(lit(as_of), founding_date)


def age_in_years(founding_date: ColumnOrName, as_of: datetime.date | Column) -> Column:
    """Return the age in 365.25-day years. `as_of` is explicit so results do not depend on the run date."""
    return age_in_days(founding_date, as_of) / DAYS_PER_YEAR


def round_age(age: ColumnOrName) -> Column:
    """Round a positive age up if its fractional part is at least 0.5; leave other values unchanged."""
    age = as_column(age)
    return when((age > 0) & (age % 1 >= 0.5), ceil(age).cast("double")).otherwise(age)
