"""Building blocks for the DuckDB statements that state report results.

Each report module keeps, beside its Spark code, an SQL statement that says
what the report returns over the raw tables registered under their own
names.  The tests run both and compare.
"""

from __future__ import annotations

from basketflow.sources.schemas import EXTRACTS


def current(*tables: str) -> str:
    """A WITH clause defining ``<table>_cur``: the latest version of every id."""
    parts = []
    for t in tables:
        key = EXTRACTS[t][1]
        parts.append(
            f"{t}_cur AS (SELECT * EXCLUDE (extract_date, line_no) FROM {t} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extract_date DESC, line_no DESC) = 1)")
    return "WITH " + ",\n".join(parts)


def pct2(num: str, den: str, scale: int = 2) -> str:
    """100 × num ÷ den rounded half away from zero."""
    return f"round(CAST(100 * {num} AS DOUBLE) / NULLIF({den}, 0), {scale})"


def full_name(first: str, last: str) -> str:
    return f"({first} || ' ' || {last})"


def tier(v: str) -> str:
    return (f"CASE WHEN {v} > 50000 THEN 'Premium' WHEN {v} > 20000 THEN 'Gold' "
            f"WHEN {v} > 10000 THEN 'Silver' ELSE 'Bronze' END")


def mean(c: str) -> str:
    return f"(CAST(sum({c}) AS DOUBLE) / NULLIF(count({c}), 0))"
