"""Business rules shared by many reports, written as Spark column expressions.

Keeping each definition in one place means every report that uses a tier,
a stock status or the on-time test agrees with the others, and all of them
run inside whole-stage code generation (no Python per row).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting date of the shipped extracts; pass ``as_of`` to report on another day.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)

# Spend tiers by lifetime value, upper tiers first (strict lower bounds).
TIER_BOUNDS = [(50000, "Premium"), (20000, "Gold"), (10000, "Silver")]
TIER_FLOOR = "Bronze"

# Known statuses of cleaned rows.
PAYMENT_STATUSES = ["pending", "completed", "failed"]
ORDER_STATUSES = ["pending", "confirmed", "processing", "out_for_delivery", "delivered", "cancelled"]
DELIVERY_STATUSES = ["pending", "assigned", "picked_up", "in_transit", "delivered", "failed"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_ts(as_of: dt.datetime | dt.date | str) -> Column:
    """The reporting instant as a zone-free timestamp literal."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    elif not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    # Built from text: a Python datetime literal would pass through the
    # session time zone on its way to a zone-free timestamp.
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def spend_tier(value: str | Column) -> Column:
    """Premium above 50,000, Gold above 20,000, Silver above 10,000, else Bronze."""
    v = col(value)
    expr = F.when(v > TIER_BOUNDS[0][0], TIER_BOUNDS[0][1])
    for bound, label in TIER_BOUNDS[1:]:
        expr = expr.when(v > bound, label)
    return expr.otherwise(TIER_FLOOR)


def stock_status(available: str | Column, reorder_level: str | Column,
                 labels: tuple[str, str, str] = ("OUT_OF_STOCK", "LOW_STOCK", "SUFFICIENT")) -> Column:
    """Out of stock at or below 0, low at or below the reorder level, else
    sufficient.  A NULL comparison falls through to the next branch; reserved
    stock is ignored."""
    a, r = col(available), col(reorder_level)
    return F.when(a <= 0, labels[0]).when(a <= r, labels[1]).otherwise(labels[2])


def is_on_time(actual: str | Column = "actual_delivery_time",
               estimated: str | Column = "estimated_delivery_time") -> Column:
    """Delivered no later than estimated; a missing time counts as late."""
    return F.coalesce(col(actual) <= col(estimated), F.lit(False))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from start to end of two zone-free timestamps (decimal)."""
    return (col(end) - col(start)).cast("decimal(20,6)")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from start to end; NULL when either is NULL."""
    return seconds_between(start, end).cast("double") / 60.0


def mean_minutes(start: str | Column, end: str | Column) -> Column:
    """Aggregate: mean fractional minutes from start to end over rows where
    both exist, from the exact sum of seconds."""
    secs = seconds_between(start, end)
    return F.try_divide(F.sum(secs).cast("double"), F.count(secs).cast("double") * 60.0)


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return (seconds_between(start, end) / 60).cast("int")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    return F.extract(F.lit("DAY"), col(end) - col(start)).cast("bigint")


def calendar_days(start_ts: str | Column, end_date: Column) -> Column:
    """Calendar days from the date of start to an end date."""
    return F.datediff(end_date, F.to_date(col(start_ts)))


def dsum(c: str | Column) -> Column:
    """Exact decimal sum, returned as double."""
    return F.sum(col(c)).cast("double")


def dmean(c: str | Column) -> Column:
    """Mean computed as exact sum over count, returned as double."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)).cast("double"))


def pct(numerator: str | Column, denominator: str | Column, scale: int | None = 2) -> Column:
    """100 × numerator ÷ denominator as double.

    With a scale the quotient is taken in exact decimal arithmetic and rounded
    half away from zero; without one it is a plain double quotient.  A zero
    or NULL denominator gives NULL.
    """
    if scale is None:
        return F.try_divide(col(numerator).cast("double") * 100.0, col(denominator).cast("double"))
    num = col(numerator).cast("decimal(24,4)") * F.lit(100)
    q = F.try_divide(num, col(denominator).cast("decimal(24,4)"))
    return F.round(q, scale).cast("double")


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero, through decimal so binary fractions do not
    move a half; returned as double."""
    return F.round(col(c).cast("decimal(38,12)"), scale).cast("double")


def title_case_runs(c: str | Column) -> Column:
    """Upper-case the first letter of every maximal run of letters and
    lower-case the rest; other characters stay ('tea (green)' → 'Tea (Green)',
    "o'hara" → "O'Hara").  NULL stays NULL."""
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))),
        "")


# White space as Python's str.strip sees it: Unicode White_Space plus the
# four information separators.
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, Unicode spaces)."""
    return F.regexp_replace(col(c), rf"^{_WS}+|{_WS}+$", "")
