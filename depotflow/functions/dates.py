"""Date expressions: work dates written in sheet names, hours and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions.text import strip_ws


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    """make_date for a valid calendar date, null otherwise (never raises)."""
    ok_month = (m >= 1) & (m <= 12) & (y >= 1) & (y <= 9999)
    first = F.when(ok_month, F.make_date(y, m, F.lit(1)))
    ok_day = (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(ok_month & ok_day, F.make_date(y, m, d))


def _parts(text: Column, pattern: str, order: tuple[int, int, int]) -> tuple[Column, Column, Column]:
    y, m, d = (F.regexp_extract(text, pattern, i).cast("int") for i in order)
    return y, m, d


def parse_day_month_year(col: Column | str) -> Column:
    """A date written exactly dd.mm.yyyy, null when it is not a valid calendar date."""
    text = _c(col)
    pattern = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$"
    y, m, d = _parts(text, pattern, (3, 2, 1))
    return F.when(text.rlike(pattern), _valid_date(y, m, d))


def parse_work_date(col: Column | str) -> Column:
    """Read a sheet name as a work date.

    The name is trimmed of white space and read as dd.mm.yyyy, yyyy-mm-dd or d.m.yy (two-digit
    years mean 20yy). The result is null when none of these gives a valid calendar date.
    """
    text = strip_ws(col)
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    short = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})$"
    y2, m2, d2 = _parts(text, iso, (1, 2, 3))
    y3, m3, d3 = _parts(text, short, (3, 2, 1))
    return F.coalesce(
        parse_day_month_year(text),
        F.when(text.rlike(iso), _valid_date(y2, m2, d2)),
        F.when(text.rlike(short), _valid_date(y3 + 2000, m3, d3)),
    )


def parse_hours(col: Column | str) -> Column:
    """Hours text trimmed, ',' read as '.', as a decimal number; null when it is not one."""
    text = F.regexp_replace(strip_ws(col), ",", ".")
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast("double"))


def parse_timestamp(col: Column | str) -> Column:
    """A time written year first ('2003-01-31 00:00:00', with up to six digits of a fraction), without time zone.

    The time of day may be missing. Null stays null; any other text that names no valid time stops the job.
    """
    text = _c(col)
    written = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$")
    time = F.when(written, text.try_cast("timestamp_ntz"))
    refuse = F.raise_error(F.concat(F.lit("no valid time: "), text)).cast("timestamp_ntz")
    return F.when(text.isNotNull(), F.coalesce(time, refuse))


def year_of(col: Column | str) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(_c(col))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_c(col).cast("date"), "month")
