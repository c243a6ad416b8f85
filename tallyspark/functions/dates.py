"""Parsing of mixed-format sale dates into ``timestamp_ntz`` without time-zone effects.

Each accepted layout must match the whole text; its parts are then assembled with
``try_make_timestamp_ntz``, which gives null for impossible dates such as 31/02/2026.
Accepted layouts, tried in this order: yyyy-M-d HH:mm:ss, yyyy-M-d'T'HH:mm:ss, yyyy-M-d,
d/M/yyyy (day first) and M-d-yyyy (month first). Years have exactly four digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import sql_name

_ISO = "'^\\\\d{4}-\\\\d{1,2}-\\\\d{1,2}([ T]\\\\d{2}:\\\\d{2}:\\\\d{2})?\\\\z'"
_DAY_FIRST = "'^\\\\d{1,2}/\\\\d{1,2}/\\\\d{4}\\\\z'"
_MONTH_FIRST = "'^\\\\d{1,2}-\\\\d{1,2}-\\\\d{4}\\\\z'"


def parse_timestamp_sql(x: str) -> str:
    parts = f"split({x}, '[-/ T:]')"

    def part(i: int) -> str:
        return f"cast(try_element_at({parts}, {i}) AS INT)"

    def make(y, m, d, hh="0", mi="0", ss="0") -> str:
        return (f"CASE WHEN {hh} < 24 AND {mi} < 60 AND {ss} < 60 "
                f"THEN try_make_timestamp_ntz({y}, {m}, {d}, {hh}, {mi}, {ss}) END")

    iso = make(part(1), part(2), part(3), f"coalesce({part(4)}, 0)", f"coalesce({part(5)}, 0)",
               f"coalesce({part(6)}, 0)")
    return (f"CAST(CASE WHEN {x} RLIKE {_ISO} THEN {iso} "
            f"WHEN {x} RLIKE {_DAY_FIRST} THEN {make(part(3), part(2), part(1))} "
            f"WHEN {x} RLIKE {_MONTH_FIRST} THEN {make(part(3), part(1), part(2))} END AS TIMESTAMP_NTZ)")


def day_before_month(c: str) -> Column:
    """Rewrite slashed dates that put the month first, so that ``parse_timestamp`` reads them; other text stays."""
    return F.regexp_replace(c, r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$2/$1/$3")


def parse_timestamp(c) -> Column:
    """Parse text dates; text that fits no layout, impossible dates and nulls give null."""
    if isinstance(c, str):
        return F.expr(parse_timestamp_sql(sql_name(c)))
    return _parse_column(c)


def _parse_column(s: Column) -> Column:
    parts = F.split(s, "[-/ T:]")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).cast("int")

    def make(y, m, d, hh, mi, ss) -> Column:
        return F.when((hh < 24) & (mi < 60) & (ss < 60), F.try_make_timestamp_ntz(y, m, d, hh, mi, ss))

    zero = F.lit(0)
    iso = make(part(1), part(2), part(3), F.coalesce(part(4), zero), F.coalesce(part(5), zero),
               F.coalesce(part(6), zero))
    return (F.when(s.rlike("^\\d{4}-\\d{1,2}-\\d{1,2}([ T]\\d{2}:\\d{2}:\\d{2})?\\z"), iso)
            .when(s.rlike("^\\d{1,2}/\\d{1,2}/\\d{4}\\z"), make(part(3), part(2), part(1), zero, zero, zero))
            .when(s.rlike("^\\d{1,2}-\\d{1,2}-\\d{4}\\z"), make(part(3), part(1), part(2), zero, zero, zero))
            .cast("timestamp_ntz"))
