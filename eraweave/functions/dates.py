"""Calendar dates from year, month and day tokens.

A date is valid when the three tokens are unsigned integers (zero padding
allowed) that form a real proleptic-Gregorian date.  Anything else yields
NULL rather than an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED = r"^[0-9]+$"
# Years 1 to 9999, months and days, each without its zero padding; of any other text nothing is left.
_DATE_PARTS = r"(?s)^(?:0*([1-9][0-9]{0,3})-0*([0-9]{1,2})-0*([0-9]{1,2})|.*)\z"


def _is_unsigned(token: Column) -> Column:
    return F.coalesce(token.rlike(_UNSIGNED), F.lit(False))


def valid_date(year: Column, month: Column, day: Column) -> Column:
    """The date year-month-day, or NULL when the tokens do not form one."""
    # Spark compiles the whole parse of a line into one method, and the JVM leaves long ones
    # uncompiled; so the text is brought into the form that a cast reads instead of being
    # checked part by part.
    text = F.regexp_replace(concat_date_parts(year, month, day), _DATE_PARTS, "000$1-$2-$3")
    return text.try_cast("date")


def date_reason(year: Column, month: Column, day: Column) -> Column:
    """Why the tokens give no date: 'not_numeric', 'impossible_date' or NULL."""
    numeric = _is_unsigned(year) & _is_unsigned(month) & _is_unsigned(day)
    return (
        F.when(~numeric, F.lit("not_numeric"))
        .when(valid_date(year, month, day).isNull(), F.lit("impossible_date"))
    )


def concat_date_parts(year: Column, month: Column, day: Column) -> Column:
    """Join the parts with '-', adding no zero padding; NULL if a part is NULL."""
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


def cast_to_date(text: Column) -> Column:
    """Cast 'y-m-d' text to a date; text that is not a date becomes NULL."""
    return text.try_cast("date")


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
