"""Date helpers: integer ``yyyyMMdd`` dates and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_date_text(c: Column) -> Column:
    """Decimal text of an integer date, sign included."""
    return c.cast("string")


def _eight_digits(c: Column) -> Column:
    # A non-zero integer whose decimal text (sign included) has eight characters and which is a
    # date candidate: negative eight-character values can never be dates.
    return c.between(10_000_000, 99_999_999)


def _as_date(c: Column) -> Column:
    """The ``yyyyMMdd`` date of an eight-digit integer, NULL when it names no real day.

    The parts come from integer division and the date from ``try_make_timestamp_ntz``, which
    returns NULL instead of failing; this keeps the generated code small, which matters because
    three of these sit in the same fused stage as the fact's joins.
    """
    year = F.call_function("div", c, F.lit(10_000))
    month = F.call_function("div", c, F.lit(100)) % 100
    day = c % 100
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def int_date_fault(c: Column) -> Column:
    """Why an integer date cleans to NULL: 'null', 'zero', 'length', 'not_a_date', or NULL if valid.

    A value is usable when it is non-zero, its decimal text (sign included) has eight characters
    and those characters name a real ``yyyyMMdd`` date.
    """
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == 0, F.lit("zero"))
        .when(F.length(int_date_text(c)) != 8, F.lit("length"))
        .when(~_eight_digits(c) | _as_date(c).isNull(), F.lit("not_a_date"))
    )


def parse_int_date(c: Column, on_invalid: str = "null") -> Column:
    """Integer ``yyyyMMdd`` to date; NULL for NULL, 0, text not eight characters, or no real date.

    ``on_invalid="error"`` instead fails the query on an eight-character value that names no
    real day (such as 20230230), for loads that must stop rather than lose a date.

    Works on the digits arithmetically instead of formatting and parsing text.
    """
    parsed = F.when(_eight_digits(c), _as_date(c))
    if on_invalid == "null":
        return parsed
    if on_invalid != "error":
        raise ValueError(f"on_invalid must be 'null' or 'error', not {on_invalid!r}")
    bad = F.length(int_date_text(c)) == 8
    message = F.concat(F.lit("not a yyyyMMdd date: "), int_date_text(c))
    return F.when(parsed.isNull() & bad, F.raise_error(message).cast("date")).otherwise(parsed)


def month_start(c: Column) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(c, "month")


def whole_years_between(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a birthday falling on ``on`` counts."""
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
