"""Date columns: lenient multi-style parsing, dates from parts and elapsed days.

All timestamps are naive (TIMESTAMP_NTZ); differences are taken in microseconds, so no
session time zone or daylight-saving rule affects them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.common import col_of, strip_space

MICROS_PER_DAY = 86_400_000_000

# English month names, January first; three-letter abbreviations are their prefixes.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june", "july", "august",
    "september", "october", "november", "december",
]

# Spreadsheet serial day numbers count from this date.
SERIAL_EPOCH = "1899-12-30"

# Two-digit years up to this value are in the 2000s, later ones in the 1900s.
CENTURY_PIVOT = 68

_MDY4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_MDY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
_ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_ISO_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-5][0-9])$"
_DMON = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
_MONTH_DY = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
_SERIAL = r"^[0-9]{5}$"


def make_ts(y, m, d, hh=None, mi=None, ss=None) -> Column:
    """Naive timestamp from integer parts; null for impossible dates instead of an error."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, m, d,
        zero if hh is None else hh,
        zero if mi is None else mi,
        (zero if ss is None else ss).cast("decimal(16,6)"),
    )


def _grp(t: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(t, pattern, idx).cast("int")


def _month_index(name: Column, abbreviated: bool) -> Column:
    names = [n[:3] for n in MONTH_NAMES] if abbreviated else MONTH_NAMES
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def parse_date(c) -> Column:
    """Parse a raw date cell written in one of the supported styles to TIMESTAMP_NTZ.

    Styles: MM/DD/YYYY; MM/DD/YY (pivot at 68); YYYY-MM-DD; YYYY-MM-DD hh:mm:ss;
    DD-Mon-YYYY; 'Month DD, YYYY'; a five-digit spreadsheet serial day. Month and day take
    one or two digits. Impossible dates and other text give null.
    """
    return parse_stripped_date(strip_space(c))


def parse_stripped_date(t: Column) -> Column:
    """:func:`parse_date` of text without white space at its edges."""
    yy = _grp(t, _MDY2, 3)
    serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), t.try_cast("int")).cast("timestamp_ntz")
    return (
        F.when(t.rlike(_MDY4), make_ts(_grp(t, _MDY4, 3), _grp(t, _MDY4, 1), _grp(t, _MDY4, 2)))
        .when(
            t.rlike(_MDY2),
            make_ts(F.when(yy <= CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900), _grp(t, _MDY2, 1), _grp(t, _MDY2, 2)),
        )
        .when(t.rlike(_ISO), make_ts(_grp(t, _ISO, 1), _grp(t, _ISO, 2), _grp(t, _ISO, 3)))
        .when(
            t.rlike(_ISO_TIME),
            make_ts(
                _grp(t, _ISO_TIME, 1), _grp(t, _ISO_TIME, 2), _grp(t, _ISO_TIME, 3),
                _grp(t, _ISO_TIME, 4), _grp(t, _ISO_TIME, 5), _grp(t, _ISO_TIME, 6),
            ),
        )
        .when(
            t.rlike(_DMON),
            make_ts(_grp(t, _DMON, 3), _month_index(F.regexp_extract(t, _DMON, 2), True), _grp(t, _DMON, 1)),
        )
        .when(
            t.rlike(_MONTH_DY),
            make_ts(
                _grp(t, _MONTH_DY, 3), _month_index(F.regexp_extract(t, _MONTH_DY, 1), False), _grp(t, _MONTH_DY, 2)
            ),
        )
        .when(t.rlike(_SERIAL), serial)
    )


def date_from_parts(year, month, day) -> Column:
    """Midnight of the given calendar date when each trimmed part is all digits and the
    date exists; otherwise null. The parts are never summed."""
    parts = [strip_space(p) for p in (year, month, day)]
    ok = parts[0].rlike("^[0-9]+$") & parts[1].rlike("^[0-9]+$") & parts[2].rlike("^[0-9]+$")
    return F.when(ok, make_ts(*[p.try_cast("int") for p in parts]))


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def floor_days_between(start, end) -> Column:
    """Whole days from start to end, rounded down (23:00 to 01:00 next day is 0; one hour
    back is -1). Exact integer arithmetic on microseconds."""
    us = micros_between(start, end)
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def elapsed_days(start, end) -> Column:
    """Elapsed days from start to end, fractions included, as DOUBLE."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))
