"""Date rules: day of a timestamp, month-year text, calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.functions.numbers import strict

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def to_day(c: Column, fmt: str | None = None) -> Column:
    """Day of a timestamp text; time of day is dropped. ISO text by default.

    Unparsable text fails the job; NULL stays NULL.
    """
    if fmt is None:
        return strict(c, "timestamp_ntz", "date").cast("date")
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparsable date: "), c))).otherwise(
        F.to_date(parsed))


def month_year(c: Column) -> Column:
    """``Mon-yy`` -> ``MM/YYYY`` (yy 69-99 are 19yy, 00-68 are 20yy), else ``Unknown``.

    The month abbreviation is matched in any letter case.
    """
    m = F.regexp_extract(c, r"^([A-Za-z]{3})-([0-9]{2})$", 1)
    y = F.regexp_extract(c, r"^([A-Za-z]{3})-([0-9]{2})$", 2)
    month = F.array_position(F.array(*[F.lit(a) for a in MONTH_ABBREVIATIONS]), F.lower(m))
    yy = y.try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    text = F.concat(F.lpad(month.cast("string"), 2, "0"), F.lit("/"), year.cast("string"))
    return F.when(c.isNotNull() & (month > 0) & yy.isNotNull(), text).otherwise(F.lit("Unknown"))


def iso_weekday(d: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return F.weekday(d) + 1


def month_name(d: Column) -> Column:
    """Full English month name ('September')."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name ('Sunday')."""
    return F.date_format(d, "EEEE")
