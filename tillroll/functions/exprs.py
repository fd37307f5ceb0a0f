"""Expressions built only from Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" found in hand-entered text columns, compared after
# trimming and lower-casing.  NULL is always missing as well.
MISSING_SPELLINGS = ("", "null")

_DEC = "decimal(38,0)"


def is_missing(c: Column, also: tuple[str, ...] = ()) -> Column:
    """True when a text value is NULL or one of the missing spellings; ``also`` adds some (lower case)."""
    return c.isNull() | F.lower(F.trim(c)).isin(*MISSING_SPELLINGS, *also)


def clean_text(c: Column, also: tuple[str, ...] = ()) -> Column:
    """Trimmed text, or NULL when the value is a missing spelling."""
    return F.when(is_missing(c, also), F.lit(None).cast("string")).otherwise(F.trim(c))


def parse_id_list(c: Column) -> Column:
    """Comma-separated integer ids to ``array<bigint>`` in written order.

    Missing text gives an empty list; blank or non-integer tokens are dropped.
    Tokens are matched against a digit pattern before casting, so text such
    as 'null' never reaches a failing cast (which is slow under ANSI mode).
    """
    tokens = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda t: F.trim(t))
    numeric = F.filter(tokens, lambda t: t.rlike(r"^[+-]?[0-9]+$"))
    ids = F.transform(numeric, lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda x: x.isNotNull())


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round a real number half away from zero to ``scale`` decimals.

    Spark rounds the shortest decimal form of a double, so 1.005 gives 1.01.
    """
    return F.round(c, scale).cast("double")


def round_ratio(num: Column, den: Column, scale: int = 2, mult: int = 100) -> Column:
    """``mult * num / den`` rounded half away from zero, exactly, for integers.

    The quotient is formed with 38-digit decimals and an exact integer
    division, so no binary rounding error can move a value across a tie.
    NULL when ``den`` is 0 or NULL.
    """
    k = 10 ** scale
    n = num.cast(_DEC)
    d = den.cast(_DEC)
    top = F.lit(2 * k * mult).cast(_DEC) * F.abs(n) + d
    bottom = F.lit(2).cast(_DEC) * d
    whole = ((top - top % bottom) / bottom).cast(_DEC)
    value = F.signum(n) * whole.cast("double") / F.lit(float(k))
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(value)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL instead of an error when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sunday_week_number(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday and 1 January in week 1.

    (day of year + weekday of 1 January with Sunday = 1 - 2) div 7 + 1,
    giving 1 to 54.  ISO ``weekofyear`` differs around New Year.
    """
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("int")


def parse_dmy(c: Column, pivot_year: int = 50) -> Column:
    """Parse ``d/m/yy`` text (zero padding optional) into a date.

    Two-digit years below ``pivot_year`` are 20yy, the rest 19yy.  Text that is
    not of that shape or names an impossible day gives NULL.
    """
    pattern = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$"
    matched = c.rlike(pattern)
    day = F.regexp_extract(c, pattern, 1).cast("int")
    month = F.regexp_extract(c, pattern, 2).cast("int")
    yy = F.regexp_extract(c, pattern, 3).cast("int")
    year = F.when(yy < pivot_year, yy + 2000).otherwise(yy + 1900)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(matched, F.try_to_date(text, "yyyy-MM-dd"))


def parse_timestamp_ntz(c: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text into a zone-less timestamp, NULL if malformed.

    The fields are taken apart by pattern and assembled with
    ``try_make_timestamp_ntz``, so impossible dates give NULL and no time zone
    is involved.
    """
    pattern = r"^\s*(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\s*$"
    parts = [F.regexp_extract(c, pattern, i).cast("int") for i in range(1, 7)]
    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(c.cast("date"), "month")


def weekday_name(c: Column) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(c, "EEEE")


def hour_of(c: Column) -> Column:
    """Hour of the day (0-23) as an int."""
    return F.hour(c).cast("int")


def minutes_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed between two timestamps (both truncated to the minute first).

    Computed as (elapsed + seconds-into-minute of start - of end) / 1 minute,
    exact in microseconds and free of any time zone, so zone-less timestamps
    give the same answer whatever the session's zone.
    """
    def into_minute(c: Column) -> Column:
        return (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")

    elapsed = F.timestamp_diff("MICROSECOND", start, end)
    return ((elapsed + into_minute(start) - into_minute(end)) / F.lit(60_000_000)).cast("bigint")


def leading_number(c: Column, integer: bool = False) -> Column:
    """The number a text value starts with (``'13.5 km'`` -> 13.5), else NULL."""
    pattern = r"^\s*(\d+)" if integer else r"^\s*(\d+(?:\.\d+)?)"
    raw = F.regexp_extract(F.coalesce(c, F.lit("")), pattern, 1)
    target = "int" if integer else "double"
    return F.when(raw != "", raw.try_cast(target))
