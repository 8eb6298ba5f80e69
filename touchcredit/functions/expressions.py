"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp text 'yyyy-MM-dd HH:mm:ss': four-digit year, two-digit month and
# day, hour 00-23, minute and second 00-59.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def timestamp_text(date_col: str | Column, time_col: str | Column) -> Column:
    """Date text and time text joined by one space (null if either is null)."""
    return F.concat(_col(date_col), F.lit(" "), _col(time_col))


def parse_timestamp(date_col: str | Column, time_col: str | Column) -> Column:
    """Zone-less timestamp of a date and a time text; null unless both are valid.

    The text must match 'yyyy-MM-dd HH:mm:ss' exactly and name a real calendar
    day: '24:00:00', an empty time or '2026-02-30' all give null. The value is
    a TIMESTAMP_NTZ, so it never depends on the session time zone.
    """
    text = timestamp_text(date_col, time_col)
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), _col(ts))


def from_epoch_millis(ms: str | Column) -> Column:
    """Zone-less timestamp from epoch milliseconds (inverse of ``epoch_millis``)."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(EPOCH_NTZ))


def format_timestamp(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a zone-less timestamp, by string cast.

    A cast, unlike ``date_format``, never shifts a value that falls into a
    daylight-saving gap of the session time zone.
    """
    return F.substring(_col(ts).cast("string"), 1, 19)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale, round half to even with ``rint``, unscale.

    This is how pandas and NumPy round, e.g. 1687.89 / 4 gives 421.972.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite number, else null (NaN and +-inf drop)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def ratio_or_zero(num: str | Column, den: str | Column, digits: int = 3) -> Column:
    """num / den rounded half to even; 0 for a null operand, zero divisor,
    infinite or undefined value. Negative values pass through."""
    r = finite_or_null(F.try_divide(_col(num), _col(den)))
    return F.coalesce(round_half_even(r, digits), F.lit(0.0))


def flag_is_one(c: str | Column) -> Column:
    """1 when an integer flag equals 1, else 0 (null counts as not 1)."""
    return F.when(_col(c) == 1, F.lit(1)).otherwise(F.lit(0))


def monday_of(date_text: str | Column) -> Column:
    """'yyyy-MM-dd' of the Monday starting the week that holds a date text."""
    d = _col(date_text).try_cast("date")
    # dayofweek is 1 for Sunday .. 7 for Saturday; Monday maps to 0 days back.
    back = (F.dayofweek(d) + F.lit(5)) % F.lit(7)
    return F.date_sub(d, back).cast("string")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Sums of money and credit are taken in decimals, so they do not depend on the
# order in which partitions are added up. A double becomes the shortest decimal
# that names it, so 16.315 is a tie when rounded to cents. 18 places keep the
# shares of a journey of billions of sessions; 20 digits are left for the total.
EXACT = "decimal(38,18)"


def units(c: str | Column) -> Column:
    """A double as a decimal of 18 places."""
    return _col(c).cast(EXACT)


def stable_sum(c: str | Column) -> Column:
    """Order-independent sum of a double column, as a decimal.

    Null when every input is null, like ``sum``.
    """
    return F.sum(units(c))


def units_to_double(u: str | Column) -> Column:
    return _col(u).cast("double")


def round_units(u: str | Column, digits: int) -> Column:
    """A decimal sum rounded half to even to ``digits`` decimals, as double.

    It is rounded to 9 places first: three thirds of 0.0005 are a tie, although
    each third was cut off at some place.
    """
    return F.bround(F.bround(_col(u), 9), digits).cast("double")
