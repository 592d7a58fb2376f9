"""Reusable cleaning steps: each takes a DataFrame and returns one.

The table cleaners in ``plans.cleaning`` are chains of these steps; the
order of the chain is part of the meaning.  Every step is a projection or a
filter, so a chain runs in one stage with no shuffle (only ``keep_first``
groups rows).  Steps that replace missing cells can count them in a
tracking column, so cleaning reports true counts of filled cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.rules import strip_ws, title_case_runs
from basketflow.operators.versions import FILE_ORDER, keep_first

# An email is local@domain.suffix: local and domain of word characters
# (Unicode letters, digits, underscore), dots or hyphens; suffix of word characters.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+$"


def _count_nulls(df: DataFrame, cols: Iterable[str], track: str | None) -> DataFrame:
    if not track:
        return df
    total = F.col(track)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return df.withColumn(track, total)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per key in file order; NULL keys equal each other."""
    return keep_first(df, keys, order_by)


def normalize_email(df: DataFrame, col: str = "email") -> DataFrame:
    """Lower-case and strip the email, then keep rows whose email looks like
    local@domain.suffix; NULL and plus-addresses are dropped."""
    return (df.withColumn(col, F.lower(strip_ws(col)))
            .where(F.coalesce(F.col(col).rlike(EMAIL_PATTERN), F.lit(False))))


def normalize_phone(df: DataFrame, col: str = "phone", track: str | None = None) -> DataFrame:
    """Keep only ASCII digits and +; NULL becomes the empty string."""
    df = _count_nulls(df, [col], track)
    return df.withColumn(col, F.regexp_replace(F.coalesce(F.col(col), F.lit("")), r"[^0-9+]", ""))


def title_case(df: DataFrame, cols: Sequence[str], strip: bool = False) -> DataFrame:
    """Capitalise every run of letters (see ``rules.title_case_runs``),
    optionally stripping white space first."""
    return df.withColumns({c: title_case_runs(strip_ws(c) if strip else F.col(c)) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object], track: str | None = None) -> DataFrame:
    """Replace NULL with a per-column constant."""
    df = _count_nulls(df, defaults, track)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def coerce_numeric(df: DataFrame, cols: Sequence[str], default=None, dtype: str = "double") -> DataFrame:
    """Parse numbers; junk becomes NULL (or ``default``).  NaN counts as junk."""
    out = {}
    for c in cols:
        parsed = F.col(c).try_cast(dtype)
        if dtype in ("double", "float"):
            parsed = F.when(~F.isnan(parsed), parsed)
        out[c] = parsed if default is None else F.coalesce(parsed, F.lit(default).cast(dtype))
    return df.withColumns(out)


def coerce_timestamp(df: DataFrame, cols: Sequence[str], drop_invalid: bool = False) -> DataFrame:
    """Parse zone-free timestamps; junk becomes NULL, or drops the row."""
    df = df.withColumns({c: F.col(c).try_cast("timestamp_ntz") for c in cols})
    if drop_invalid:
        for c in cols:
            df = df.where(F.col(c).isNotNull())
    return df


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose values are all > 0; NULL is dropped."""
    for c in cols:
        df = df.where(F.col(c) > 0)
    return df


def filter_domain(df: DataFrame, col: str, allowed: Sequence[str], default: str | None = None,
                  track: str | None = None) -> DataFrame:
    """Fill NULL with ``default``, then keep rows whose value is listed
    (exact, case-sensitive match)."""
    if default is not None:
        df = fill_defaults(df, {col: default}, track)
    return df.where(F.col(col).isin(list(allowed)))


def null_out_of_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Blank a value outside [lo, hi] (or (lo, hi) when not inclusive); the row stays."""
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        ok = ok & ((c <= hi) if inclusive else (c < hi))
    return df.withColumn(col, F.when(ok, c))


def clamp_non_negative(df: DataFrame, cols: Sequence[str], track: str | None = None) -> DataFrame:
    """NULL becomes 0 and negatives become 0; integers stay integers."""
    df = _count_nulls(df, cols, track)
    return df.withColumns({c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)) for c in cols})
